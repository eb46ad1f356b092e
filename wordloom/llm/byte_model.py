"""Prediction by partial matching over bytes: contexts have up to five
bytes. What a context hasn't seen escapes to the next shorter one, which leaves
out the symbols that the longer one has offered."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A byte that UTF-8 never uses: some stand before a text, one ends it.
END = b"\xff"
LONGEST = 6  # a context and the byte behind it
SHORT = 3  # strings of up to so many bytes are few enough to be known everywhere
SYMBOLS = 256
COUNTED_BYTES, SCORED_BYTES = 4_000_000, 4_000_000
# Texts whose grams are looked up together, and texts scored at once.
CHUNK_BYTES, SCORED_TEXTS = 32_000_000, 1 << 15
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def ends(codes: np.ndarray, length: int) -> np.ndarray:
    """The last bytes of strings given as numbers."""
    return codes & ((1 << 8 * length) - 1)


def merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    begins = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1))
    return codes[begins], np.add.reduceat(counts[order], begins) if len(begins) else counts


def places(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where codes stand among the known ones, which are in order, and whether they do."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def grams(text: bytes, at_a_time: int) -> Iterator[np.ndarray]:
    """For every byte of a text and its end, that byte and the five before it
    as one number; a bounded part of a long text at a time."""
    whole = END * (LONGEST - 1) + text + END
    for k in range(0, len(whole) - LONGEST + 1, at_a_time):
        a = np.frombuffer(whole[k:k + at_a_time + LONGEST - 1], np.uint8).astype(np.int64)
        code = a[:len(a) - LONGEST + 1].copy()
        for j in range(1, LONGEST):
            code <<= 8
            code |= a[j:len(a) - LONGEST + 1 + j]
        yield code


def gram_counts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct grams with their counts, for some texts at a time."""
    held, size = [], 0
    for text in texts:
        for codes in grams(text, COUNTED_BYTES):
            held.append(codes)
            size += len(codes)
            if size >= COUNTED_BYTES:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def text_scores(texts: Iterable[bytes], logs_of: Callable[[np.ndarray], np.ndarray]) -> list[float]:
    """log10 probability of every text with its end, as ``logs_of`` gives those
    of distinct grams, which are in order."""
    sums, held, owners, size = [], [], [], 0

    def add_up() -> None:
        # A gram's code has 48 bits, which leaves 15 for the text that it is from.
        keyed = np.concatenate([codes << 15 | k for k, codes in enumerate(held)])
        keyed.sort()
        codes = keyed >> 15
        begins = np.flatnonzero(np.diff(codes, prepend=-1))
        logs = np.repeat(logs_of(codes[begins]), np.diff(begins, append=len(codes)))
        for k, x in zip(owners, np.bincount(keyed & (SCORED_TEXTS - 1), logs, len(held)).tolist()):
            sums[k] += x

    for text in texts:
        sums.append(0.0)
        for codes in grams(text, SCORED_BYTES):
            held.append(codes)
            owners.append(len(sums) - 1)
            size += len(codes)
            if size >= SCORED_BYTES or len(held) == SCORED_TEXTS:
                add_up()
                held, owners, size = [], [], 0
    if held:
        add_up()
    return sums


class Level(NamedTuple):
    """The strings of one length with their log10 probabilities after what
    stands before their last byte, and these contexts with the log10 weights of
    their escapes."""
    codes: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


class ByteModel:
    """The model of given counts: for each length up to ``LONGEST``, the
    strings that occur and how often."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.counts = counts

    @cached_property
    def levels(self) -> tuple[np.ndarray, list[Level]]:
        """Log probabilities of single bytes, and a level for each longer length.

        A string has its count's share of its context, after as many more as
        the context has distinct symbols: these escape. The escape is spread
        over the symbols that the context doesn't know, as the next shorter
        context weighs them.
        """
        def in_order(length: int) -> tuple[np.ndarray, np.ndarray]:
            return merged(*self.counts.get(length, (np.empty(0, np.int64), np.empty(0, np.int64))))

        single = np.ones(SYMBOLS)
        known, counts = in_order(1)
        single[known] += counts
        single /= single.sum()
        levels, shorter = [], single[known]
        for length in range(2, LONGEST + 1):
            codes, counts = in_order(length)
            if not len(codes):
                break
            begins = np.flatnonzero(np.diff(codes >> 8, prepend=-1))
            distinct, total = np.diff(begins, append=len(codes)), np.add.reduceat(counts, begins)
            p = counts / np.repeat(total + distinct, distinct)
            offered = np.add.reduceat(shorter[np.searchsorted(known, ends(codes, length - 1))], begins)
            escape = distinct / (total + distinct) / np.maximum(1 - offered, 1e-6)
            levels.append(Level(codes, np.log10(p), codes[begins] >> 8, np.log10(escape)))
            known, shorter = codes, p
        return np.log10(single), levels

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of every gram after the others."""
        single, levels = self.levels
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        for length in range(len(levels) + 1, 1, -1):
            level, mine = levels[length - 2], ends(codes[left], length)
            at, hit = places(level.codes, mine)
            out[left[hit]] += level.log_p[at[hit]]
            left = left[~hit]
            at, hit = places(level.contexts, mine[~hit] >> 8) if len(left) else (left, left)
            out[left] += np.where(hit, level.escape[at], 0)
        out[left] += single[codes[left] & 0xFF]
        return out

    def scores(self, texts: Iterable[bytes]) -> list[float]:
        """log10 probability of every text with its end."""
        return text_scores(texts, self.log_probabilities)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def chunk_grams(texts: Iterable[bytes], others: Iterable[bytes], groups: int) -> pa.Table:
    """``part, codes, counts``: how often each gram of some texts and others
    occurs in the former. The model rates those of a part together; the last
    row, without a part, has the counts of short strings."""
    parts = [(codes, counts * learned) for learned, some in ((1, texts), (0, others)) for codes, counts in gram_counts(some)]
    codes, counts = merged(*map(np.concatenate, zip(*parts)))
    part = ((ends(codes >> 8, SHORT).view(np.uint64) * _SPREAD >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    order, sizes = np.argsort(part, kind="stable"), np.bincount(part, minlength=groups)
    short, held = merged(ends(codes, SHORT), counts), np.flatnonzero(sizes)
    sizes = np.append(sizes[held], len(short[0]))
    return pa.table({"part": pa.array([*held.tolist(), None], pa.int32()), "codes": lists(np.concatenate([codes[order], short[0]]), sizes),
                     "counts": lists(np.concatenate([counts[order], short[1]]), sizes)})


def lists(values: np.ndarray | list, sizes: np.ndarray | list) -> pa.ListArray:
    """Values in lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def gram_logs(found: DataFrame) -> DataFrame:
    """``chunk, codes, logs``: the grams of stored ``chunk_grams`` rows with
    their log10 probabilities, as the counts of all chunks teach them.

    A gram's probability hangs on strings that share the last ``SHORT`` bytes of
    its context, and on shorter ones. So the grams of a part share these, and
    only the counts of short strings are sent to all.
    """
    def rated(rows: pa.Table) -> pa.Table:
        given = rows["codes"].combine_chunks()
        every = given.flatten().to_numpy()
        codes, counts = merged(every, rows["counts"].combine_chunks().flatten().to_numpy())
        seen = counts > 0
        longer = {n: merged(ends(codes[seen], n), counts[seen]) for n in range(SHORT + 1, LONGEST + 1)}
        logs = ByteModel(shared.value | longer).log_probabilities(codes).astype(np.float32)
        return pa.table({"chunk": rows["chunk"], "codes": given,
                         "logs": lists(logs[np.searchsorted(codes, every)], given.value_lengths().to_numpy())})

    short = found.where("part IS NULL").select(F.explode(F.arrays_zip("codes", "counts")).alias("s"))
    table = short.groupBy("s.codes").agg(F.sum("s.counts").alias("n")).where("n > 0").toArrow()
    codes, counts = (table.column(k).to_numpy() for k in (0, 1))
    shared = found.sparkSession.sparkContext.broadcast({n: merged(ends(codes, n), counts) for n in range(1, SHORT + 1)})
    parts = found.where("part IS NOT NULL").select("part", "chunk", "codes", "counts")
    return parts.groupBy("part").applyInArrow(rated, "chunk int, codes array<long>, logs array<float>")
