"""Alignment of two tokenizers: where tokens of both end at the same byte, a
text falls into groups that hold the same bytes in either vocabulary, and
tokens that share bytes are linked.

The first tokenizer is a byte-level one (a ``tokenizers`` file), the second a
SentencePiece model. Both see the text behind one space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.texts import decoded
from wordloom.session import stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level tokenizers of this family cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder runs out of stack on longer runs of white space.
LONG_GAP = re.compile(r"\s{2000}")
# Bytes of text that are aligned at a time.
CHUNK_BYTES = 2_000_000
# Token pairs with more than one in so many links are broadcast: there are
# fewer of them than this, whatever the corpus. All others are joined by shuffling.
FREQUENT_SHARE = 500_000
# A pair of token ids as one number.
PAIR_SHIFT = 32


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it can be seen, else the next one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + k): b for k, b in enumerate(unseen)}


class ByteLevelTokenizer:
    """Token ids of a byte-level tokenizer file, and the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            table = json.load(file)
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        symbols, model = byte_symbols(), table["model"]
        self.tokens = [b""] * self.exact.get_vocab_size()
        for token, k in model["vocab"].items():
            self.tokens[k] = bytes(symbols[c] for c in token)
        # The fast encoder merges by id; it gives the file's ids only if the file's merges come in that order.
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        plain = table["normalizer"] is None and table["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.fast = None
        if plain and ids == sorted(ids) and len(ids) + 256 == len(model["vocab"]):
            ranks = {self.tokens[k]: k for k in model["vocab"].values()}
            self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.fast is None or LONG_GAP.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """Piece ids of a SentencePiece model, and the bytes of every id."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(self.model.get_piece_size())
        self.tokens = [
            bytes([int(p[1:-1], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in zip(size, self.model.id_to_piece([*size]))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class Aligner:
    """Aligns texts, many at a time."""

    def __init__(self, byte_level: ByteLevelTokenizer, pieces: PieceTokenizer):
        self.sides = byte_level, pieces
        self.lengths = [np.array([*map(len, side.tokens)]) for side in self.sides]
        # Every id as text with what follows it: a comma within its group, else a bar or a semicolon.
        names = [f"{k}{end}" for side, ends in zip(self.sides, (",|", ",;")) for end in ends for k in range(len(side.tokens))]
        self.names = np.array(names, dtype=object)
        first, second = (len(side.tokens) for side in self.sides)
        self.offsets = 0, first, 2 * first, 2 * first + second

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids, or none where the pieces don't give back the
        text. (Byte-level tokens always do: they cut its bytes and change none.)"""
        if not text:
            return [], []
        whole = (" " + text).encode()
        pieces = self.sides[1].encode(text)
        if b"".join(map(self.sides[1].tokens.__getitem__, pieces)) != whole:
            return [], []
        return self.sides[0].encode(" " + text), pieces

    def align(self, texts: list[str]) -> dict[str, list]:
        """Per text: the numbers of tokens, groups and links, the groups as
        text, and its distinct linked id pairs with how often each is linked."""
        encoded = [self.encode(t) for t in texts]
        counts = [np.array([len(e[s]) for e in encoded]) for s in (0, 1)]
        a, b = (np.fromiter(chain.from_iterable(e[s] for e in encoded), np.int64, counts[s].sum()) for s in (0, 1))
        if not len(a):
            none = [0] * len(texts)
            return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups": [""] * len(texts),
                    "pairs": [[]] * len(texts), "times": [[]] * len(texts)}
        # Texts stand one behind the other; each starts and ends a group.
        ends_a, ends_b = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        # From every byte offset to the token that ends there, counted from 1.
        at_a, at_b = np.zeros((2, ends_a[-1] + 1), np.int32)
        at_a[ends_a], at_b[ends_b] = np.arange(1, len(a) + 1), np.arange(1, len(b) + 1)
        closes_a, closes_b = at_b[ends_a] > 0, at_a[ends_b] > 0
        group_a, group_b = closes_a.cumsum() - closes_a, closes_b.cumsum() - closes_b
        last_a, last_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1

        # Each stretch between neighbouring ends belongs to one token of either side: a link.
        stretches = np.flatnonzero((at_a > 0) | (at_b > 0))
        link_a, link_b = np.searchsorted(ends_a, stretches), np.searchsorted(ends_b, stretches)
        bounds_a, bounds_b = (np.concatenate([[0], c.cumsum()]) for c in counts)
        owner = np.repeat(np.arange(len(texts)), counts[0])
        text_of = owner[link_a]
        n_groups = np.bincount(owner[closes_a], minlength=len(texts))
        n_links = np.bincount(text_of, minlength=len(texts))

        # A group's ids of the first side come before those of the second.
        names = np.empty(len(a) + len(b), dtype=object)
        names[np.arange(len(a)) + np.concatenate([[0], last_b])[group_a]] = self.names[a + np.where(closes_a, self.offsets[1], 0)]
        names[np.arange(len(b)) + last_a[group_b]] = self.names[b + np.where(closes_b, self.offsets[3], self.offsets[2])]
        starts = bounds_a + bounds_b
        groups = ["".join(names[i:j].tolist())[:-1] for i, j in zip(starts, starts[1:])]

        code = (a[link_a] << PAIR_SHIFT) | b[link_b]
        order = np.lexsort((code, text_of))
        code, text_of = code[order], text_of[order]
        first = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (text_of[1:] != text_of[:-1])]))
        times = np.diff(first, append=len(code))
        cut = np.searchsorted(text_of[first], np.arange(len(texts) + 1))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "n_links": n_links, "groups": groups,
                "pairs": [code[first[i:j]] for i, j in zip(cut, cut[1:])], "times": [times[i:j] for i, j in zip(cut, cut[1:])]}


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of two files, read once in each process."""
    return Aligner(ByteLevelTokenizer(byte_level_file), PieceTokenizer(piece_file))


ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
           "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}


def align_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups,
    pairs, times``.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and the SentencePiece
    tokenizer. ``groups`` lists the ids between common ends as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the distinct id pairs of linked tokens
    (the first id shifted left by 32 bits, plus the second), each linked
    ``times`` times in the document.

    A null or empty text has no tokens, and neither has one that the
    pieces don't give back byte by byte. Repeated rows and null ids keep their
    results; an empty table gives no rows; other columns are left out. The
    files default to those of the folder ``TOKENIZER_DIR`` and must be
    readable on every executor.
    """
    files = [given or os.path.join(os.environ["TOKENIZER_DIR"], name)
             for given, name in ((byte_level_file, BYTE_LEVEL_FILE), (piece_file, PIECE_FILE))]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*files)
        for batch in batches:
            ids, texts, size = [], [], 0
            for k, (one, value) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                ids.append(one.as_py())
                texts.append(decoded(value.as_py()))
                size += len(texts[-1])
                if size > CHUNK_BYTES or k == batch.num_rows:
                    found = tool.align(texts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), *[pa.array(found[c], kind) for c, kind in ALIGNED.items()]],
                        names=["doc_id", *ALIGNED])
                    ids, texts, size = [], [], 0

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links of all documents join two ids, and
    whether no other first id is linked to the second one more often."""
    pairs = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    # There are no more rows for a second id than the first vocabulary has tokens.
    second = F.col("pair").bitwiseAND(F.lit((1 << PAIR_SHIFT) - 1))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(second)))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to the rows of ``align_tokenizers`` and
    drops ``pairs`` and ``times``.

    ``count_sum`` adds up, over a document's links, how often their ids are
    linked in all documents; ``n_best`` counts the links whose first id is the
    one most often linked to their second one (ties included).
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(rows), "pair-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    frequent = F.col("count") * FREQUENT_SHARE > total
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    known = links.join(F.broadcast(counts.where(frequent)), "pair", "left")

    def summed(linked: DataFrame) -> DataFrame:
        return linked.groupBy("row").agg(F.sum(F.col("times") * F.col("count")).alias("count_sum"),
                                         F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))

    rare = known.where("count IS NULL").select("row", "pair", "times").join(counts.where(~frequent), "pair")
    sums = summed(known.where("count IS NOT NULL")).union(summed(rare)).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["count_sum", "n_best"])
