"""Near-duplicate documents: minima of many universal hashes over word
shingles propose pairs, full shingle sets confirm them, and connected
components group them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from wordloom.llm.components import connected_components
from wordloom.session import checkpointed

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
# Two texts at the threshold miss each other in all bands once in 20,000 times.
BANDS, ROWS = 50, 6
HASHES = BANDS * ROWS
# Share of equal signature bytes below which a pair can't be similar enough:
# five standard deviations under the threshold.
LEAST_EQUAL = 0.63
# Ids that one broadcast may hold (8 bytes each); more are joined by shuffling.
BROADCAST_IDS = 4_000_000
# Group members that one task compares at a time, and the most that buckets
# with common members may hold to be compared as one group.
BLOCK_MEMBERS = 2500
MERGED_MEMBERS = 4 * BLOCK_MEMBERS

_seeds = np.random.default_rng(20_011)
_FACTORS = _seeds.integers(0, 2**63, HASHES, dtype=np.uint64) * 2 + 1
_OFFSETS = _seeds.integers(0, 2**63, HASHES, dtype=np.uint64)
_PLACES = _seeds.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_CHUNK = 16_384


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit hashes; fewer words than a
    shingle has make one of all."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total + hashes[k:len(words) - size + 1 + k] * _PLACES[k])
    return np.unique(total)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the minimum of every hash function over it."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((HASHES, len(sets)), np.uint64)
    buffer = np.empty_like(values)
    for k in range(HASHES):
        np.multiply(values, _FACTORS[k], out=buffer)
        buffer += _OFFSETS[k]
        np.minimum.reduceat(buffer, starts, out=out[k])
    return out.T


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, set digest and signature: a byte of every minimum."""
    def sketch(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [k for k, s in enumerate(sets) if len(s)]
        short: list = [None] * len(sets)
        if full:
            for k, row in zip(full, _mixed(signatures([sets[k] for k in full])).astype(np.uint8)):
                short[k] = row.tobytes()
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array(short, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])

    for batch in batches:
        ids, sets, size = [], [], 0
        for one, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(one)
            sets.append(shingle_hashes(text.as_py()))
            size += len(sets[-1])
            if size >= _CHUNK:
                yield sketch(ids, sets)
                ids, sets, size = [], [], 0
        if ids:
            yield sketch(ids, sets)


def shingles(text: bytes) -> set[tuple[bytes, ...]]:
    """The shingle set of a text, by its words."""
    words = text.lower().split()
    return set(zip(*[words[k:] for k in range(SHINGLE_WORDS)])) if len(words) >= SHINGLE_WORDS else {tuple(words)} - {()}


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' shingle sets are similar enough."""
    out, last, left = [], None, set()
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x != last:  # the pairs of one document come together
            last, left = x, shingles(x)
        right = shingles(y)
        common = len(left & right)
        out.append(100 * common >= LEAST_PERCENT * (len(left) + len(right) - common))
    return pa.array(out, pa.bool_())


@F.arrow_udf(BooleanType())
def _promising(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two signatures agree often enough for a similar pair."""
    x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, HASHES) for s in (a, b))
    return pa.array((x == y).mean(1) >= LEAST_EQUAL, pa.bool_())


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` restricted to the ``id`` values of ``ids``, or to all others
    (``left_anti``). So few ids as fit a broadcast spare the texts a shuffle."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, docs["doc_id"] == ids["id"], how)


def _side(table: DataFrame, name: str, value: str) -> DataFrame:
    return table.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))


def _star_links(stars: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``a, b`` pairs whose texts are similar, told by signatures and then
    by full sets, but for those that other links join anyway. Each document is
    first compared with one centre only, so that few texts travel."""
    def similar(pairs: DataFrame) -> DataFrame:
        full = pairs.join(_side(texts, "a", "text"), "a").join(_side(texts, "b", "text"), "b")
        return checkpointed(full.where(_similar("text_b", "text_a")).select("a", "b"))

    screened = checkpointed(stars.join(_side(sketches, "a", "signature"), "a").join(_side(sketches, "b", "signature"), "b")
                            .where(_promising("signature_a", "signature_b")).select("a", "b"))
    links = similar(screened.groupBy("a").agg(F.min("b").alias("b")))
    placed = connected_components(links)
    apart = screened.join(_side(placed, "a", "component"), "a", "left").join(_side(placed, "b", "component"), "b", "left").where(
        F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
    return links.union(similar(apart.select("a", "b")))


def _common(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements a sorted set shares with each of the others."""
    every = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    return np.add.reduceat(hit, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _links_across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the members of one group (or of two blocks of them) that
    join components, screened by signatures and confirmed on full sets. If the
    group is the bucket of one band, a pair is left to the first band it shares."""
    rows = rows.sort_values("id")
    signature = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, HASHES)
    sets = [shingle_hashes(t) for t in rows["text"]]
    sizes = np.array([*map(len, sets)])
    ids, component, block = (rows[c].to_numpy().copy() for c in ("id", "component", "block"))
    band = rows["band"].iat[0]
    one_block = rows["first"].iat[0] == rows["second"].iat[0]
    links = []
    for k in range(len(rows) - 1):
        at = np.flatnonzero((component[k + 1:] != component[k]) & (one_block | (block[k + 1:] != block[k]))) + k + 1
        equal = signature[at] == signature[k]
        chosen = equal.mean(1) >= LEAST_EQUAL
        if band >= 0:
            chosen &= equal.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
        at = at[chosen]
        if not len(at):
            continue
        common = _common(sets[k], [sets[j] for j in at])
        for j in at[100 * common >= LEAST_PERCENT * (sizes[k] + sizes[at] - common)]:
            if component[j] != component[k]:
                links.append((ids[j], ids[k]))
                component[component == component[j]] = component[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _remaining_links(members: DataFrame, components: DataFrame, details: DataFrame) -> DataFrame:
    """Links within buckets of three or more that those found so far leave in
    different components.

    Buckets with common members are compared as one group, so that each text
    travels once. Where that would make a group too large, every bucket stays
    on its own; large ones are compared block by block.
    """
    placed = members.where("n > 2").join(components, "id", "left").select(
        "band", "bucket", "center", "id", "n", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_rows = checkpointed(placed.join(apart.select("bucket"), "bucket"))
    merged = connected_components(open_rows.select("id", "center"))
    grouped = open_rows.join(merged.select("id", F.col("component").alias("group")), "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = checkpointed(grouped.groupBy("group").agg(F.countDistinct("id").alias("size")))
    grouped = grouped.join(sizes, "group")
    small = F.col("size") <= MERGED_MEMBERS
    rows = grouped.where(small).select("id", "component", "group", F.col("size").alias("n"), F.lit(-1).alias("band")).distinct().union(
        grouped.where(~small).select("id", "component", F.col("bucket").alias("group"), "n", "band"))
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    spread = dealt.select("id", "component", "group", "band", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return checkpointed(spread.join(details, "id").groupBy("group", "band", "first", "second").applyInPandas(
        _links_across, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked if their sets of 5-word shingles (of lower-cased
    words) have a Jaccard similarity of 0.75 or more; ``component_id`` is the
    smallest id that links lead to. Documents with equal sets are compared as
    one. A document without words has no links, and neither has one without
    id; repeated rows each keep their result; other columns are left out.

    In every band bucket, all members are first compared with the smallest id.
    What that leaves unconnected within a bucket is then compared in full, so
    large groups of copies cost no all-pairs search.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketched = checkpointed(docs.mapInArrow(_sketched, "doc_id long, n_shingles long, digest binary, signature binary"))
    distinct = checkpointed(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")))

    rows_of_band = lambda k: F.substring("signature", k * ROWS + 1, ROWS)
    banded = distinct.select("id", F.posexplode(F.array(*[F.xxhash64(F.lit(k), rows_of_band(k)) for k in range(BANDS)])).alias("band", "bucket"))
    buckets = checkpointed(banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("center")).where("n > 1"))
    members = checkpointed(banded.join(buckets, "bucket"))
    of_members = members.select("id").distinct()
    sketches = with_ids(distinct.select(F.col("id").alias("doc_id"), "signature"), of_members).withColumnRenamed("doc_id", "id")
    texts = checkpointed(with_ids(docs, of_members).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "text"))

    stars = members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    components = connected_components(_star_links(stars, sketches, texts))
    more = _remaining_links(members, components, sketches.join(texts, "id"))
    placed = lambda name: components.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    between = more.join(placed("a"), "a", "left").join(placed("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between).select(F.col("id").alias("component"), F.col("component").alias("whole"))

    by_set = distinct.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    by_set = checkpointed(by_set.join(joined, "component", "left").select(
        "digest", F.coalesce("whole", "component").alias("component_id")))
    return sketched.select("doc_id", "n_shingles", "digest").join(by_set, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id`` and ``text``) that stand for their
    group of near copies. Rows that repeat an id and its text are one document."""
    groups = checkpointed(near_duplicate_groups(docs))
    removed = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 AND id IS NOT NULL").select("id")
    kept = with_ids(docs, removed, "left_anti")
    if repeated.isEmpty():
        return kept
    return with_ids(kept, repeated, "left_anti").union(with_ids(kept, repeated).dropDuplicates(["doc_id", "text"]))
