"""Benchmark decontamination: finds passages of test questions and answers in
training texts with one automaton over all their word windows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from wordloom.llm.texts import decoded
from wordloom.session import checkpointed

# Words are runs of digits, letters and all non-ASCII characters. Bytes of
# UTF-8 beyond ASCII never equal an ASCII byte, so words are cut on bytes.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW_WORDS = 13
# Words of benchmark text behind one automaton. About 2 KB of memory a word.
BLOCK_WORDS = 100_000

FOUND = (StructType().add("n_words", LongType())
         .add("hits", ArrayType(StructType().add("first", LongType()).add("last", LongType())))
         .add("items", ArrayType(StringType())))
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text."""
    return (text or b"").translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def window_automaton(items: Iterable[tuple[str, bytes]], size: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """The automaton over every window of ``size`` words of the items (an item
    of fewer words is one window). A match gives the window's word count and
    the ids of the items that hold it."""
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            window = words[k:k + size]
            key = _joined(window)
            if key not in automaton:
                automaton.add_word(key, (len(window), set()))
            automaton.get(key)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def merged(hits: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges (both ends included) with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(hits):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def occurrences(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count, hit word ranges and found item ids of one text, scanned once."""
    words = words_of(text)
    hits, items = [], set()
    if words and len(automaton):
        ends = None
        for end, (n, owners) in automaton.iter(_joined(words)):
            if ends is None:  # where each word's closing space stands
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            last = int(np.searchsorted(ends, end))
            hits.append((last - n + 1, last))
            items |= owners
    return len(words), merged(hits), items


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items, in blocks of about ``most`` words."""
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    block, size = [], 0
    for name, value in rows.where(F.col(text).isNotNull() & F.col(item_id).isNotNull()).toLocalIterator():
        block.append((name, bytes(value)))
        size += len(words_of(block[-1][1]))
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def _scanner(automaton: Broadcast) -> Callable[[Column, Column], Column]:
    """The column function that adds one automaton's matches to what earlier ones found."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for t, b in zip(texts, before):
            n, hits, items = occurrences(t.as_py(), automaton.value)
            if (old := b.as_py()) is not None:
                hits = merged([*hits, *((h["first"], h["last"]) for h in old["hits"])])
                items = items | {*old["items"]}
            out.append({"n_words": n, "hits": [{"first": a, "last": z} for a, z in hits], "items": sorted(items)})
        return pa.array(out, type=_FOUND_ARROW)

    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "found",
                        item_id: str = "item_id", item_text: str = "text",
                        block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the column ``output``: ``n_words``, the word ranges
    ``hits`` that lie inside any benchmark window, and the ids ``items`` found.

    A benchmark beyond ``block_words`` words is scanned for in blocks, one
    automaton at a time, with the texts' state kept in the shared checkpoint
    folder between them; so neither the driver nor a task ever holds more
    than one block. Null and empty texts have no words; benchmark rows
    without id or text are ignored and repeated ones change nothing; an empty
    benchmark finds nothing; an existing column ``output`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.withColumn(output, F.lit(None).cast(FOUND))
    for k, block in enumerate(_blocks(benchmark, item_id, item_text, block_words)):
        scan = _scanner(context.broadcast(window_automaton(block)))
        if k:
            docs = checkpointed(docs)
        docs = docs.withColumn(output, scan(F.col(text).cast("binary"), F.col(output)))
    return docs


def hit_spans(text: str, hits: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where word ranges stand in the original text, in code points."""
    words = [m.span() for m in WORD.finditer(text)]
    return [(words[first][0], words[last][1]) for first, last in hits]


@F.arrow_udf(ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
def _original(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for t, f in zip(texts, found):
        hits = (f.as_py() or {}).get("hits") or []
        spans = hit_spans(decoded(t.as_py()), ((h["first"], h["last"]) for h in hits)) if hits else []
        out.append([{"start": a, "end": b} for a, b in spans])
    return pa.array(out, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def benchmark_passages(text: str = "text", found: str = "found") -> Column:
    """The found passages' places in the original text, in code points."""
    return _original(F.col(text).cast("binary"), F.col(found))
