"""Passages that occur more than once in a corpus, found to the byte and removed.

Every string of 200 bytes has a key: the smallest hash of the 72-byte strings
in it. Equal strings share their key wherever they stand, so texts are cut
where the key changes, and only stretches with a common key are compared, by
their order as suffixes. No text travels unless its key occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from wordloom.llm.near_duplicates import BROADCAST_IDS
from wordloom.session import stored

LENGTH = 200
GRAM = 72
# Strings that can hold one 72-byte string, and so the most of one stretch. They are
# fewer than LENGTH, so that its first and its last string hold all of it.
STRETCH = LENGTH - GRAM + 1
# Bytes that are hashed at a time.
CHUNK_BYTES = 150_000
# Stretches that one task compares at a time, and the most of one key among them.
BUNDLE_STRETCHES, KEY_STRETCHES = 4000, 1000

_SPREAD, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_NONE = np.uint64(2**64 - 1)


def string_hashes(data: np.ndarray, *lengths: int) -> Iterator[np.ndarray]:
    """64-bit hashes of all strings of the given lengths (in rising order) in some bytes."""
    def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = first[:len(second)] * _STEP
        out += second
        out ^= out >> np.uint64(32)
        return out

    powers = [(data.astype(np.uint64) + np.uint64(1)) * _SPREAD]
    while 2 ** len(powers) <= lengths[-1]:
        powers.append(joined(powers[-1], powers[-1][2 ** (len(powers) - 1):]))
    for length in lengths:
        parts = [k for k in reversed(range(len(powers))) if length >> k & 1]
        out, done = powers[parts[0]], 2 ** parts[0]
        for k in parts[1:]:
            out, done = joined(out, powers[k][done:]), done + 2 ** k
        yield out * _SPREAD


def stretches(blocks: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cuts blocks of ``LENGTH`` bytes or more where the key of their strings
    changes: block, start and number of strings of every stretch, its key, a
    hash of all its bytes, and whether its key occurs in it twice."""
    lengths = np.array([*map(len, blocks)])
    begins = lengths.cumsum() - lengths
    grams, strings = string_hashes(np.frombuffer(b"".join(blocks), np.uint8), GRAM, LENGTH)
    keys, span = grams, 1
    while 2 * span <= STRETCH:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    keys = np.minimum(keys[:len(strings)], keys[STRETCH - span:][:len(strings)])
    for end in (begins + lengths)[:-1]:  # strings that run on into the next block are none
        keys[end - LENGTH + 1:end] = _NONE
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    at = np.arange(len(keys))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % STRETCH == 0
    cuts = np.flatnonzero(new)
    sizes = np.diff(cuts, append=len(keys))
    real = keys[cuts] != _NONE
    cuts, sizes = cuts[real], sizes[real]
    ends = cuts + sizes - 1
    around = sliding_window_view(grams, STRETCH)
    first = cuts + around[cuts].argmin(1)
    last = ends + STRETCH - 1 - around[ends][:, ::-1].argmin(1)
    whole = (strings[cuts] * _STEP + strings[ends]) * _STEP + sizes.astype(np.uint64)
    block = np.searchsorted(begins, cuts, "right") - 1
    return block, cuts - begins[block], sizes, keys[cuts].view(np.int64), whole.view(np.int64), first != last


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of every text; a bounded part of a long one at a time."""
    def found(owners: list, blocks: list[bytes]) -> pa.RecordBatch:
        block, start, size, key, whole, loops = stretches(blocks)
        ids, versions, offsets = (pa.array(c, kind).take(pa.array(block)) for c, kind in zip(zip(*owners), (pa.int64(), pa.int32(), pa.int64())))
        starts = pa.array(start + offsets.to_numpy())
        return pa.RecordBatch.from_arrays(
            [ids, versions, starts, pa.array(size, pa.int32()), pa.array(key), pa.array(whole), pa.array(loops)],
            names=["id", "version", "start", "size", "key", "whole", "loops"])

    for batch in batches:
        owners, blocks, held = [], [], 0
        for one, version, value in zip(*batch.columns):
            text = value.as_py() or b""
            for k in range(0, len(text) - LENGTH + 1, CHUNK_BYTES):
                owners.append((one.as_py(), version.as_py(), k))
                blocks.append(text[k:k + CHUNK_BYTES + LENGTH - 1])
                held += len(blocks[-1])
                if held >= CHUNK_BYTES:
                    yield found(owners, blocks)
                    owners, blocks, held = [], [], 0
        if blocks:
            yield found(owners, blocks)


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For every value, the place of the nearest smaller one before it, or -1."""
    values = np.append(values, -1)  # place -1 holds less than all others
    near = np.arange(-1, len(values) - 2)
    left = np.arange(len(near))
    while len(left := left[values[near[left]] >= values[left]]):
        near[left] = near[near[left]]
    return near


def earlier_copies(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For the string of ``length`` bytes at each of the rising ``starts``, the
    number of an earlier one that equals it, or -1.

    In suffix order, the strings that share most with one are its neighbours;
    of the earlier ones these are the nearest smaller positions on both sides.
    """
    strings = sliding_window_view(data, length)[starts].view(f"S{length}")[:, 0]
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    rank = np.concatenate([[0], (ranked[1:] != ranked[:-1]).cumsum()])
    sources = np.full(len(starts), -1)
    before, after = nearest_smaller(order), len(order) - 1 - nearest_smaller(order[::-1])[::-1]
    for near in (before, after):
        inside = np.flatnonzero((near >= 0) & (near < len(order)))
        inside = inside[rank[near[inside]] == rank[inside]]
        sources[order[inside]] = order[near[inside]]
    return sources


def _compared(keep_first: bool):
    def matches(rows: pd.DataFrame) -> pd.DataFrame:
        """The parts of a bundle's stretches that occur in it twice."""
        place = ["id", "version", "start"]
        rows = rows.drop_duplicates(place).sort_values(place, na_position="first")
        sizes = rows["size"].to_numpy()
        lengths = sizes + LENGTH - 1
        owner = np.repeat(np.arange(len(rows)), sizes)
        inner = np.arange(len(owner)) - (sizes.cumsum() - sizes)[owner]
        sources = earlier_copies(np.frombuffer(b"".join(rows["bytes"]), np.uint8), (lengths.cumsum() - lengths)[owner] + inner)
        copied = sources >= 0
        if not keep_first:
            copied[sources[copied]] = True
        # Neighbouring strings of one stretch make one span.
        goes_on = copied[1:] & copied[:-1] & (owner[1:] == owner[:-1])
        first = np.flatnonzero(copied & ~np.concatenate([[False], goes_on]))
        last = np.flatnonzero(copied & ~np.concatenate([goes_on, [False]]))
        found = rows.iloc[owner[first]]
        return pd.DataFrame({"id": found["id"].array, "version": found["version"].array,
                             "start": found["start"].array + inner[first], "end": found["start"].array + inner[last] + LENGTH})
    return matches


WANTED = "array<struct<start:long,size:int,key:long,common:boolean>>"


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text. A stretch whose key is
    too common to compare in one task gives the hashes of its strings instead."""
    names = ["id", "version", "start", "size", "key", "bytes", "string"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64()]
    for batch in batches:
        for one, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            rows = []
            for w in wanted:
                part = text[w["start"]:w["start"] + w["size"] + LENGTH - 1]
                if w["common"]:
                    (hashes,) = string_hashes(np.frombuffer(part, np.uint8), LENGTH)
                    rows += [(one, version, w["start"] + k, 1, w["key"], None, h) for k, h in enumerate(hashes.view(np.int64).tolist())]
                else:
                    rows.append((one, version, w["start"], w["size"], w["key"], part, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def _with_texts(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``table`` (one row per ``id, version``) with the text of its document.
    So few ids as fit a broadcast spare all other texts a shuffle."""
    ids = table.select(F.col("id").alias("of")).distinct()
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        docs = docs.join(F.broadcast(ids), F.col("id").eqNullSafe(F.col("of")), "left_semi")
    found = table.withColumnsRenamed({"id": "of", "version": "of_version"})
    return docs.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))).drop("of", "of_version")


def repeated_spans(docs: DataFrame, keep_first: bool) -> DataFrame:
    """``id, version, start, end`` of strings in ``id, version, text`` rows
    that occur more than once. They may overlap."""
    cut = stored(docs.mapInArrow(_cut, "id long, version int, start long, size int, key long, whole long, loops boolean"), "stretches")
    twice = cut.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("looped")).where("n > 1 OR looped").select("key")
    cut = stored(cut.join(stored(twice, "keys"), "key", "left_semi"), "repeated-stretches")
    place = F.struct("id", "version", "start", "size")
    wholes = stored(cut.groupBy("key", "whole").agg(
        F.count("*").alias("n"), F.max("loops").alias("loops"), F.min(place).alias("first")), "distinct-stretches")

    # Stretches that occur again as a whole need no comparison.
    end = F.col("start") + F.col("size") + LENGTH - 1
    copied = cut.join(wholes.where("n > 1").select("key", "whole", "first"), ["key", "whole"])
    if keep_first:
        copied = copied.where(~place.eqNullSafe(F.col("first")))
    copied = copied.select("id", "version", "start", end.alias("end"))

    # One of each is compared with the others of its key.
    keys = wholes.groupBy("key").agg(F.count("*").alias("n_key"), F.max("loops").alias("looped")).where("n_key > 1 OR looped")
    wanted = wholes.select("key", "first.*").join(keys, "key").select(
        "id", "version", F.struct("start", "size", "key", (F.col("n_key") > KEY_STRETCHES).alias("common")).alias("part"))
    by_text = stored(wanted.groupBy("id", "version").agg(F.collect_list("part").alias("wanted")), "open-stretches")
    parts = stored(_with_texts(docs, by_text).select("id", "version", "text", "wanted").mapInArrow(
        _extracted, "id long, version int, start long, size int, key long, bytes binary, string long"), "open-texts")
    few, common = parts.where("bytes IS NOT NULL"), parts.where("bytes IS NULL").drop("bytes").distinct()
    bundles = few.count() // BUNDLE_STRETCHES + 1
    compared = few.withColumn("bundle", F.pmod(F.xxhash64("key"), F.lit(bundles))).groupBy("bundle").applyInPandas(
        _compared(keep_first), "id long, version int, start long, end long")
    same = common.groupBy("key", "string").agg(F.count("*").alias("n"), F.min(F.struct("id", "version", "start")).alias("first")).where("n > 1")
    again = common.join(stored(same, "common-strings"), ["key", "string"])
    if keep_first:
        again = again.where(~F.struct("id", "version", "start").eqNullSafe(F.col("first")))
    return copied.union(compared).union(again.select("id", "version", "start", (F.col("start") + LENGTH).alias("end")))


SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())


@F.arrow_udf(StructType().add("removed", ArrayType(SPAN)).add("kept", BinaryType()))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's spans, merged where they touch, and the bytes outside them."""
    out = []
    for text, found in zip(texts, spans):
        text, merged = text.as_py() or b"", []
        for s in sorted(found.as_py() or [], key=lambda s: s["start"]):
            if merged and s["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], s["end"])
            else:
                merged.append({"start": s["start"], "end": s["end"]})
        edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
        out.append({"removed": merged, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
    return pa.array(out, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_first: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    A byte is removed if a string of 200 bytes that covers it occurs elsewhere
    in the corpus, in the same document or another; occurrences may overlap.
    ``keep_first`` keeps the first occurrence of every string, by ``doc_id``
    and place; without it all go. ``removed`` lists the removed runs as byte
    offsets, the end exclusive, and ``kept`` holds the remaining bytes, which
    need not be whole characters. Strings are judged on the texts as given.

    A null text is empty. A repeated row is a copy of the other one, but
    ``keep_first`` treats both alike, as the first or as later ones. Null ids
    are fine; an empty table gives no rows; other columns are left out.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.select("id", F.hash("text").alias("version"), "text")  # tells apart texts of one id
    spans = repeated_spans(rows, keep_first)
    by_text = stored(spans.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")
    return _result(rows, by_text)


def _result(rows: DataFrame, by_text: DataFrame) -> DataFrame:
    def described(text: DataFrame, without: Column) -> DataFrame:
        return text.select("id", F.octet_length("text").cast("long").alias("n_bytes"), without.alias("w")).select(
            F.col("id").alias("doc_id"), "n_bytes", "w.removed", "w.kept")

    found = by_text.withColumnsRenamed({"id": "of", "version": "of_version"})
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    places = found.select("of", "of_version")
    few = places.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    untouched = rows.join(F.broadcast(places) if few else places, same, "left_anti")
    none = F.struct(F.array().cast(ArrayType(SPAN)).alias("removed"), F.col("text").alias("kept"))
    return described(_with_texts(rows, by_text), _without("text", "spans")).union(described(untouched, none))
