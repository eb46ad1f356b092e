"""Spelling variants: words of a corpus that differ by one edit, and the more
frequent word that each is a variant of."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import decoded
from wordloom.session import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
# How much more frequent than a variant its form is at least.
LEAST_RATIO = 2
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
# Words of one tile side, of one task, and tile pairs compared at a time.
TILE, BUNDLE_WORDS, TILES_AT_A_TIME = 32, 40_000, 256


def words_of(text: str) -> list[str]:
    """The runs of Latin letters in a text, with A to Z in lower case."""
    return WORD.findall(text.encode().lower().decode())


def dropped_letters(found: Counter[str], doc_id: int | None, every: int) -> Counter[str]:
    """The words of a document after one in ``every`` distinct ones, chosen by
    a checksum of the document's id and the word, has lost a letter."""
    start, out = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode()), Counter()
    for word, n in found.items():
        h = zlib.crc32(word.encode(), start)
        if h % every == 0:
            k = h % len(word)
            word = word[:k] + word[k + 1:]
        out[word] += n
    return out


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", drop_letter_every: int | None = None) -> DataFrame:
    """``word, n``: the words of 5 letters or more that occur at least 3 times
    in all texts. Null texts have none; repeated rows count again.

    With ``drop_letter_every``, that share of each document's words first
    loses a letter (see ``dropped_letters``): made-up typing errors, by which
    the search for variants can be judged.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            long = {w: n for w, n in held.items() if len(w) >= LEAST_LENGTH}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([*long], pa.string()), pa.array([*long.values()], pa.int64())], names=["word", "n"])

        for batch in batches:
            for one, value in zip(*batch.columns):
                found = words_of(decoded(value.as_py()))
                held.update(dropped_letters(Counter(found), one.as_py(), drop_letter_every) if drop_letter_every else found)
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    return rows.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def common_starts(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """How many of the first ``length`` code points every word of a tile shares
    with every word of the tile beside it, from padded code-point matrices."""
    alive = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    shared = np.zeros(alive.shape, np.int32)
    for c in range(length):
        alive &= left[:, :, None, c] == right[:, None, :, c]
        if not alive.any():
            break
        shared += alive
    return shared


def single_edits(words: np.ndarray, group: np.ndarray, by_end: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all word pairs of one group that differ by one edit.

    The words have ``shorter`` code points or one more, and come sorted by
    group. Tiles of them are compared with all tiles that hold words of the
    same groups. A pair is one edit apart if its common start and end together
    reach the longer length less one. Pairs that share their first half are
    found in groups by start, and left out of those ``by_end``.
    """
    n, width = len(words), shorter + 1
    pad = -n % TILE
    codes = lambda w: np.pad(np.array(w, f"U{width}").view(np.uint32).reshape(n, width), ((0, pad), (0, 0))).reshape(-1, TILE, width)
    starts, ends = codes(words), codes([w[::-1] for w in words])
    length = np.pad([*map(len, words)], (0, pad)).reshape(-1, TILE)
    group = np.pad(group, (0, pad), constant_values=-1).reshape(-1, TILE)
    by_end = np.pad(by_end, (0, pad)).reshape(-1, TILE)
    place = np.arange(n + pad).reshape(-1, TILE)
    # The last tile that starts with a group that a tile ends with.
    reach = np.searchsorted(np.where(group[:, 0] < 0, np.iinfo(np.int64).max, group[:, 0]), group.max(1), "right") - 1
    reach = np.maximum(reach, np.arange(len(group)))
    spans = reach - np.arange(len(group)) + 1
    first = np.repeat(np.arange(len(group)), spans)
    second = first + np.arange(len(first)) - np.repeat(spans.cumsum() - spans, spans)
    found = []
    for k in range(0, len(first), TILES_AT_A_TIME):
        i, j = first[k:k + TILES_AT_A_TIME], second[k:k + TILES_AT_A_TIME]
        start = common_starts(starts[i], starts[j], shorter)
        end = common_starts(ends[i], ends[j], shorter)
        longer = np.maximum(length[i][:, :, None], length[j][:, None, :])
        near = ((start + end >= longer - 1) & (group[i][:, :, None] == group[j][:, None, :]) & (group[i] >= 0)[:, :, None]
                & (place[i][:, :, None] < place[j][:, None, :])
                & (np.minimum(length[i][:, :, None], length[j][:, None, :]) == shorter)
                & ~(by_end[i][:, :, None] & (start >= shorter // 2)))
        t, a, b = np.nonzero(near)
        found.append((place[i[t], a], place[j[t], b]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every near pair in a bundle of groups. Where a group
    is dealt out in blocks, only pairs from both blocks are new."""
    out = []
    for shorter, some in rows.groupby("shorter"):
        some = some.assign(group=some.groupby(["by_end", "part", "first", "second"], sort=False).ngroup()).sort_values("group")
        a, b = single_edits(some["word"].to_numpy(), some["group"].to_numpy(), some["by_end"].to_numpy(), int(shorter))
        block = some["block"].to_numpy()
        new = (block[a] != block[b]) | (some["first"].to_numpy()[a] == some["second"].to_numpy()[a])
        a, b = a[new], b[new]
        for x, y in ((a, b), (b, a)):
            out.append(pd.DataFrame({"word": some["word"].array[x], "near": some["word"].array[y], "near_n": some["n"].array[y]}))
    return pd.concat(out)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``word, n`` rows that differ by
    exactly one inserted, deleted or replaced code point.

    Two such words share the first half of the shorter one, or the rest of it
    as their end, so only words with a common half are compared.
    """
    length = F.length("word")
    sides = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    part = F.when(F.col("by_end"), F.expr("right(word, shorter - shorter div 2)")).otherwise(F.expr("left(word, shorter div 2)"))
    halves = stored(sides.withColumn("part", part), "word-halves")
    group = ["shorter", "by_end", "part"]
    sizes = halves.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BUNDLE_WORDS)
    dealt = halves.join(stored(sizes, "half-sizes"), group).withColumn("block", F.pmod(F.xxhash64("word"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    bundles = halves.count() // BUNDLE_WORDS + 1
    dealt = dealt.select("word", "n", *group, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    bundle = F.pmod(F.xxhash64(*group, "first", "second"), F.lit(bundles))
    return dealt.withColumn("bundle", bundle).groupBy("bundle").applyInPandas(_near_words, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row per word of a ``word, n`` table of distinct words: ``word, form,
    root, n, n_near, form_n``.

    ``n_near`` counts the words that are one edit away. ``form`` is the most
    frequent of them (of equal ones the first in code-point order) if it is at
    least twice as frequent as the word, else null. ``root`` is where forms
    lead in the end: the word itself if it has none. An empty table gives no rows.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= LEAST_RATIO * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")

    # Every step doubles how far a root lies; counts double too, so a few suffice.
    roots = stored(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
