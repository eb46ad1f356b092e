"""How likely a byte follows two others: the character model that rates the
spellings of disguised words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A byte that UTF-8 never uses: two stand before a text, one ends it.
END = b"\xff"
SYMBOLS = 256
CHUNK_BYTES = 4_000_000


def trigrams_of(text: bytes) -> Iterator[np.ndarray]:
    """Every byte of a text and its end, each with the two bytes before it, as
    one number; a bounded part of a long text at a time."""
    whole = END + END + text + END
    for k in range(0, len(whole) - 2, CHUNK_BYTES):
        a = np.frombuffer(whole[k:k + CHUNK_BYTES + 2], np.uint8).astype(np.uint32)
        yield (a[:-2] << 16) | (a[1:-1] << 8) | a[2:]


def trigram_counts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct trigrams with their counts, for some texts at a time."""
    held, size = [], 0
    for text in texts:
        for codes in trigrams_of(text):
            held.append(codes)
            size += len(codes)
            if size >= CHUNK_BYTES:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


class SpellingModel:
    """The model of given trigram counts. It travels as counts; each process
    works out its table of log probabilities (64 MB) when it first needs it."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts = np.asarray(codes, np.int64), np.asarray(counts, np.int64)

    def __getstate__(self) -> dict:
        return {"codes": self.codes, "counts": self.counts}

    @cached_property
    def table(self) -> np.ndarray:
        """log10 probability of a byte after two others, by their trigram.

        A context predicts the symbols it has seen in proportion to their
        counts and escapes with the weight of its number of distinct symbols;
        the next shorter context then shares that among the symbols not yet
        offered, and the last level treats all that are left alike.
        """
        by_context = np.zeros(SYMBOLS**3, np.float32)
        by_context[self.codes] = self.counts
        by_context = by_context.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        by_last = by_context.sum(0, dtype=np.float64)
        levels = by_last.sum(0), np.ones(SYMBOLS)
        table = np.empty((SYMBOLS, SYMBOLS, SYMBOLS), np.float32)
        for last in range(SYMBOLS):
            offered = np.zeros((SYMBOLS, SYMBOLS), bool)
            mass = np.ones((SYMBOLS, 1))
            p = np.zeros((SYMBOLS, SYMBOLS))
            for counts in (by_context[:, last].astype(np.float64), by_last[last], *levels):
                left = np.where(offered, 0, counts)
                total, new = left.sum(1, keepdims=True), left > 0
                offered |= new
                # No escape from a context that leaves nothing to predict.
                escapes = np.where(offered.all(1, keepdims=True) | (counts is levels[-1]), 0, new.sum(1, keepdims=True))
                with np.errstate(invalid="ignore", divide="ignore"):
                    p += np.where(total > 0, mass * left / (total + escapes), 0)
                    mass = np.where(total > 0, mass * escapes / (total + escapes), mass)
            table[:, last] = np.log10(p)
        return table.reshape(-1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for codes, counts in trigram_counts((t.as_py() or b"").lower() for t in batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype("int32")), pa.array(counts, pa.int64())], names=["code", "n"])


def byte_trigrams(texts: DataFrame) -> DataFrame:
    """``code, n``: how often each byte trigram occurs in a one-column table of
    texts, with A to Z in lower case. There are 2^24 rows at most."""
    return texts.mapInArrow(_counted, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def spelling_model(trigrams: DataFrame) -> SpellingModel:
    """The model of ``code, n`` rows."""
    rows = trigrams.select("code", "n").toPandas()
    return SpellingModel(rows["code"].to_numpy(), rows["n"].to_numpy())
