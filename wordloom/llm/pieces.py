"""SentencePiece encoding and decoding with the piece table of a given model.

The table's pieces merge in the order of their scores, as byte-pair models
are trained, so the ids are those that the model's own tools give. (A search
for the best-scoring path through a lattice of pieces gives other ids for
such models.) Every text decodes to itself.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from wordloom.llm.texts import decoded

SPACE = "▁"
# No piece goes on from a letter to a space, nor over a line break. Most models
# have none that goes on from a letter to punctuation either; then a word is a
# segment without the punctuation behind it, and more of them repeat.
SEGMENT = r"\x20*[^\x20\n]+|\x20+|\n"
WORD_SEGMENT = r"\x20*\w+(?<![\W_²])(?=[.,:;!?)|])|" + SEGMENT
BEYOND_WORD = re.compile(r"[^\W_²][.,:;!?)|]")
# Encoded segments that a process remembers, twice over.
REMEMBERED = 80_000
# Texts of a batch that are encoded or decoded at once, to hold little memory.
TEXTS_AT_ONCE = 250
# From so many characters on, neighbours wait in a queue instead of a list.
LONG_SEGMENT = 300


class PieceTable:
    """Pieces with their ids and merge order, and the ids of single bytes."""

    def __init__(self, order: dict[str, float], ids: dict[str, int], first_byte: int):
        self.order, self.ids, self.first_byte = order, ids, first_byte
        # What each id stands for; the last entry, nothing, serves all unknown ids.
        contents = [b""] * (max([first_byte + 255, *ids.values()]) + 2)
        for piece, i in ids.items():
            contents[i] = piece.replace(SPACE, " ").encode()
        contents[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]
        self.contents = pa.array(contents, pa.binary())
        self.segments = re.compile(SEGMENT if any(map(BEYOND_WORD.search, ids)) else WORD_SEGMENT)
        # Segments met lately; the older ones make way when the newer are full.
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "older": {}}

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """The table of a SentencePiece model file with byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i): -model.get_score(i) for i in plain}, {model.id_to_piece(i): i for i in plain},
                   model.piece_to_id("<0x00>"))

    def merged(self, segment: str) -> list[int]:
        """The ids of one segment: of all neighbours that form a piece, the
        pair with the best score merges first, the leftmost of equals."""
        parts = self._merged_long(segment) if len(segment) > LONG_SEGMENT else list(segment)
        order, none = self.order.get, math.inf
        ranks = [order(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            parts[k] = pair = parts[k] + parts.pop(k + 1)
            del ranks[k]
            if k < len(ranks):
                ranks[k] = order(pair + parts[k + 1], none)
            if k:
                ranks[k - 1] = order(parts[k - 1] + pair, none)
        ids = []
        for part in parts:
            found = self.ids.get(part)
            ids += [self.first_byte + b for b in part.encode()] if found is None else [found]
        return ids

    def _merged_long(self, segment: str) -> list[str]:
        """The merged parts of a long segment, with the pairs in a queue."""
        order, parts = self.order, list(segment)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = [(order[pair], k, pair) for k, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in order]
        heapify(queue)
        while queue:
            _, k, pair = heappop(queue)
            n = after[k]
            if n >= len(parts) or not parts[k] or parts[k] + parts[n] != pair:
                continue  # one of the two has merged since
            parts[k], parts[n] = pair, ""
            after[k] = n = after[n]
            if n < len(parts):
                before[n] = k
                if (longer := pair + parts[n]) in order:
                    heappush(queue, (order[longer], k, longer))
            if (b := before[k]) >= 0 and (longer := parts[b] + pair) in order:
                heappush(queue, (order[longer], b, longer))
        return [p for p in parts if p]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; an empty one has none."""
        ids: list[int] = []
        known = self.known
        for segment in self.segments.findall(f" {text}") if text else ():
            found = known.get(segment)
            if found is None:
                found = self.older.get(segment) or self._ids(segment)
                if len(known) >= REMEMBERED:
                    self.older, self.known = known, (known := {})
                if len(segment) <= 64:
                    known[segment] = found
            ids += found
        return ids

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """The ids of each stored text of a batch; a null text has null ids."""
        encode = lambda part: pa.array([self.encode(decoded(t.as_py())) if t.is_valid else None for t in part], pa.list_(pa.int32()))
        return in_parts(encode, texts)

    def _ids(self, segment: str) -> list[int]:
        if SPACE not in segment:
            return self.merged(segment.replace(" ", SPACE))
        # Where a text holds the sign for a space itself, it is kept as bytes.
        sign = [self.first_byte + b for b in SPACE.encode()]
        first, *rest = [self.merged(p.replace(" ", SPACE)) for p in segment.split(SPACE)]
        return first + [i for ids in rest for i in sign + ids]

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, all joined at once, without the space that encoding puts first."""
        start, end = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
        ids, nothing = lists.values.slice(start, end - start).fill_null(-1), len(self.contents) - 1
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, nothing))
        parts = pa.ListArray.from_arrays(pc.subtract(lists.offsets, pa.scalar(start, pa.int32())), self.contents.take(pc.if_else(known, ids, nothing)))
        texts = pc.binary_join(parts, b"")
        texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        texts = pc.if_else(lists.is_valid(), texts, None)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that break off within a character
            return pa.array([decoded(t) if t is not None else None for t in texts.to_pylist()], pa.string())


def in_parts(function: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """``function`` of a whole batch, worked out for a few of its values at a time."""
    return pa.concat_arrays([function(values.slice(k, TEXTS_AT_ONCE)) for k in range(0, max(len(values), 1), TEXTS_AT_ONCE)])


def _table(model_path: str | None) -> PieceTable:
    return PieceTable.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(docs: DataFrame, text: str = "text", output: str = "pieces", model_path: str | None = None) -> DataFrame:
    """``docs`` with the column ``output``: the piece ids of each whole text.

    ``model_path`` is read where the job is started; it defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. A null text
    has null ids and an empty one none; an existing column ``output`` is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(_table(model_path))

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        return table.value.encode_batch(texts)

    # Called non-deterministic, the function isn't run again for each use of its result.
    return docs.withColumn(output, encoded.asNondeterministic()(F.col(text).cast("binary")))


def decode_texts(docs: DataFrame, ids: str = "pieces", output: str = "text", model_path: str | None = None) -> DataFrame:
    """``docs`` with the column ``output``: the text of each list of piece ids.

    Null for a null list. Null ids and ids that the model lacks stand for nothing,
    and bytes that form no character for U+FFFD.
    """
    table = docs.sparkSession.sparkContext.broadcast(_table(model_path))

    @F.arrow_udf(StringType())
    def texts(lists: pa.Array) -> pa.Array:
        return in_parts(table.value.decode, lists)

    return docs.withColumn(output, texts(F.col(ids)))
