"""Approximate statistics in one pass with bounded memory.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``).
* Most frequent words: the frequent-items sketch behind ``approx_top_k``.
* Document frequency of every term: a count-min sketch written as a Spark
  aggregation over ``(row, bucket)`` cells, so its state never exceeds
  ``depth * width`` groups whatever the vocabulary.
* Length quantiles: Greenwald-Khanna (``percentile_approx``).
* IDF from a Bernoulli sample of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms, line_tokens
from wordloom.operators.tokens import explode_values

DEFAULT_RSD = 0.01
DEFAULT_TOP_WORDS = 100
# Words are dealt by hash to so many sketches, each of which tracks so many words.
TOP_K_SKETCHES = 64
TOP_K_ITEMS_TRACKED = 1 << 14
CMS_DEPTH = 5
CMS_WIDTH = 1 << 20
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.1


def vocabulary_size(docs: DataFrame, text_col: str = "body", rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: ``distinct_terms_est`` (relative standard deviation ``rsd``)."""
    terms = explode_values(docs, F.array_distinct(body_terms(text_col)), "term")
    return terms.agg(F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms_est"))


def top_words(lines: DataFrame, k: int = DEFAULT_TOP_WORDS, line_col: str = "line",
              items_tracked: int = TOP_K_ITEMS_TRACKED) -> DataFrame:
    """``word, n_est`` for the ``k`` words with the largest estimated counts.

    Each word belongs to one of a fixed number of frequent-items sketches. Only
    the partial sketches of one such part are merged in a task, and each part
    hands on its ``k`` best words.
    """
    words = explode_values(lines, line_tokens(line_col), "word")
    part = F.pmod(F.xxhash64("word"), F.lit(TOP_K_SKETCHES))
    top = words.groupBy(part.alias("part")).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(items_tracked)})").alias("top"))
    items = explode_values(top, F.col("top"), "it")
    found = items.select(F.col("it.item").alias("word"), F.col("it.count").cast("long").alias("n_est"))
    return found.orderBy(F.desc("n_est"), "word").limit(k)


def document_frequency_estimates(docs: DataFrame, text_col: str = "body", depth: int = CMS_DEPTH,
                                 width: int = CMS_WIDTH) -> DataFrame:
    """``term, df_est`` for every term: a count-min estimate (never below the
    true df; above it by at most about ``e * pairs / width`` with high
    probability, ``pairs`` being the number of (document, term) pairs).

    The sketch is the aggregation ``(row, bucket) -> count`` of every
    distinct (document, term) pair hashed into ``depth`` rows of ``width``
    buckets; the vocabulary then reads its ``depth`` cells and keeps the
    smallest.
    """
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def cells(df: DataFrame) -> DataFrame:
        with_row = explode_values(df, rows, "row", tuple(df.columns))
        return with_row.withColumn("bucket", F.pmod(F.xxhash64("term", "row"), F.lit(width)))

    pairs = explode_values(docs, F.array_distinct(body_terms(text_col)), "term")
    sketch = cells(pairs).groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = pairs.select("term").distinct()
    probes = cells(vocabulary).join(sketch, ["row", "bucket"])
    return probes.groupBy("term").agg(F.min("c").cast("long").alias("df_est"))


def length_quantiles(docs: DataFrame, text_col: str = "body", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: ``p50, p90, p99`` (rank error about ``1 / accuracy``) and the
    exact ``max_terms`` of document lengths in terms."""
    lengths = docs.select(F.size(body_terms(text_col)).cast("long").alias("n"))
    q = lengths.agg(F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"), F.max("n").alias("m"))
    return q.select(F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"), F.col("m").cast("long").alias("max_terms"))


def sampled_idf(docs: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 17,
                text_col: str = "body") -> DataFrame:
    """``term, idf_est = -ln(dfs / Ns)`` from a Bernoulli sample keeping each
    row with probability ``fraction``. Frequent terms are estimated well;
    rare ones may be missing or rough."""
    sample = docs.sample(withReplacement=False, fraction=fraction, seed=seed)
    total = sample.select(F.count(F.lit(1))).scalar()
    terms = explode_values(sample, F.array_distinct(body_terms(text_col)), "term")
    dfs = terms.groupBy("term").agg(F.count(F.lit(1)).alias("dfs"))
    return dfs.select("term", (-F.ln(F.col("dfs") / total)).alias("idf_est"))
