"""The term pairs that share the most documents, computed exactly without
forming every pair of every document.

A pair's document count is at most the smaller df of its two terms. First
the pairs among the ``seed_terms`` most frequent terms are counted; the
``k``-th largest of those counts, ``L``, is a lower bound for the ``k``-th
best pair overall (the seed set grows until it holds ``k`` pairs). Any pair reaching ``L`` has both terms with df >= L, so
only those terms are paired within each document. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms
from wordloom.operators.tokens import explode_values
from wordloom.session import stored

DEFAULT_PAIRS = 1000
# Term sets up to this many terms are broadcast to the semi-join, so the
# occurrences are not shuffled on term; larger sets are joined by a shuffle.
MAX_BROADCAST_TERMS = 100_000


# Up to so many different terms of a batch, all its pairs are counted by one matrix product.
MATRIX_TERMS = 2000
# Pairs that a task writes down at once where the terms are more.
PAIRS_AT_ONCE = 4_000_000


def _pair_counts(owner: np.ndarray, term: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs ``a < b`` of numbered terms that documents share and in how many, in
    parts that may repeat a pair. Row k says that document ``owner`` holds ``term``."""
    if n_terms <= MATRIX_TERMS:
        held = np.zeros((n_docs, n_terms), np.float32)
        held[owner, term] = 1
        shared = np.triu(held.T @ held, 1)
        a, b = np.nonzero(shared)
        yield a, b, shared[a, b].astype(np.int64)
        return
    # Each row meets the later rows of its document, which hold greater terms.
    later = np.searchsorted(owner, owner, side="right") - np.arange(len(owner)) - 1
    ends = np.cumsum(later)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE))
    for rows in np.split(np.arange(len(owner)), cuts):
        n = later[rows]
        other = np.repeat(rows + 1 - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, docs = np.unique(np.repeat(term[rows], n) * n_terms + term[other], return_counts=True)
        yield pairs // n_terms, pairs % n_terms, docs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term_a, term_b, docs`` of each batch of documents, given by their sorted terms."""
    for batch in batches:
        terms = batch.column(0)
        names, codes = np.unique(terms.flatten().cast(pa.binary()).to_numpy(zero_copy_only=False), return_inverse=True)
        owner = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        names = pa.array(names, pa.binary()).cast(pa.string())
        for a, b, docs in _pair_counts(owner, codes, len(terms), len(names)):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(docs, pa.int64())],
                                             names=["term_a", "term_b", "docs"])


def _pairs_within(sets: DataFrame, terms: DataFrame) -> DataFrame:
    """Count, over documents, the pairs of their terms that are in ``terms``.
    Tasks add up the pairs of many documents before anything is shuffled."""
    chosen = explode_values(sets, F.col("terms"), "term", ("doc",)).join(terms, "term", "left_semi")
    per_doc = chosen.groupBy("doc").agg(F.sort_array(F.collect_set("term")).alias("s"))
    counted = per_doc.select("s").mapInArrow(_counted, "term_a string, term_b string, docs long")
    return counted.groupBy("term_a", "term_b").agg(F.sum("docs").alias("docs"))


def top_pairs(docs: DataFrame, k: int = DEFAULT_PAIRS, text_col: str = "body", id_col: str = "doc_id",
              seed_terms: int | None = None) -> DataFrame:
    """``rank, term_a, term_b, docs``: the ``k`` pairs (term_a < term_b in
    byte order) found together in the most documents, ties by the terms."""
    sets = stored(docs.select(F.col(id_col).alias("doc"), F.array_distinct(body_terms(text_col)).alias("terms")), "term-sets")
    dfs = stored(explode_values(sets, F.col("terms"), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df")), "frequencies")
    seed = seed_terms or max(2, int((2 * k) ** 0.5) + 2)
    totals = dfs.agg(F.count(F.lit(1)).alias("terms"), F.sum("df").alias("occurrences")).first()
    vocabulary, occurrences = totals["terms"], totals["occurrences"] or 0
    ranked_terms = dfs.orderBy(F.col("df").desc(), F.col("term"))
    while True:
        frequent = ranked_terms.limit(seed).select("term")
        seed_counts = _pairs_within(sets, F.broadcast(frequent) if seed <= MAX_BROADCAST_TERMS else frequent)
        kth = seed_counts.orderBy(F.col("docs").desc()).limit(k)
        bound_row = kth.agg(F.count(F.lit(1)).alias("n"), F.min("docs").alias("m")).first()
        if bound_row["n"] >= k or seed >= vocabulary:
            break
        seed *= 4
    # A whole vocabulary with fewer than k pairs has few pairs to count.
    bound = int(bound_row["m"]) if bound_row["n"] >= k else 1
    eligible = dfs.where(F.col("df") >= bound).select("term")
    # Terms with df >= bound have dfs summing to at most all occurrences, so
    # there are at most occurrences / bound of them.
    if occurrences // bound <= MAX_BROADCAST_TERMS:
        eligible = F.broadcast(eligible)
    counted = _pairs_within(sets, eligible).where(F.col("docs") >= bound)
    best = counted.orderBy(F.col("docs").desc(), F.col("term_a"), F.col("term_b")).limit(k)
    w = Window.orderBy(F.col("docs").desc(), F.col("term_a"), F.col("term_b"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "term_a", "term_b", "docs")
