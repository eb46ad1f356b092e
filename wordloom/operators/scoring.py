"""Term frequency, inverse document frequency and their products.

* ``tf = n * 0.5 / max_n + 0.5`` (augmented term frequency, in (0.5, 1]),
  where ``n`` is a term's count in a document and ``max_n`` the document's
  largest count.
* ``idf = -ln(df / N)``, natural log and no smoothing, where ``df`` counts the
  documents containing the term and ``N`` is the number of documents.
* ``tfidf = tf * idf``.

Each document row is its own document, even when doc_ids repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms
from wordloom.operators.tokens import explode_runs, explode_values, with_term_runs
from wordloom.session import checkpointed, stored

DEFAULT_TOP_K = 10
# So many terms are few enough to be sent to every task.
COMMON_TERMS = 100_000


def augmented_tf(n: Column | str, max_n: Column | str) -> Column:
    """``n * 0.5 / max_n + 0.5`` in this exact operation order."""
    n = F.col(n) if isinstance(n, str) else n
    max_n = F.col(max_n) if isinstance(max_n, str) else max_n
    return n * F.lit(0.5) / max_n + F.lit(0.5)


def idf_of(df: Column | str, total: Column) -> Column:
    """``-ln(df / N)``; ``df == N`` gives -0.0, which compares equal to 0."""
    df = F.col(df) if isinstance(df, str) else df
    return -F.ln(df / total)


def document_total(docs: DataFrame, total_documents: int | None = None) -> Column:
    """``N`` as a column: the given total, or the number of rows of ``docs``.

    The row count is a scalar subquery, so the plan stays lazy and the count
    runs once as its own small job. A given total must be positive.
    """
    if total_documents is None:
        return docs.select(F.count(F.lit(1))).scalar()
    if int(total_documents) <= 0:
        raise ValueError(f"the number of documents must be positive, got {total_documents}")
    return F.lit(int(total_documents)).cast("long")


def term_frequency(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``term, doc_id, tf`` for every document row and distinct term in it.

    Computed per row without a shuffle; ``keep`` carries extra columns along.
    """
    runs = with_term_runs(docs.select(id_col, text_col, *keep), text_col)
    rows = explode_runs(runs, (id_col, "max_n", *keep))
    return rows.select("term", id_col, augmented_tf("n", "max_n").alias("tf"), *keep)


def document_frequency(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``term, df``: the number of document rows that contain each term.

    Each row contributes a term once; the count is aggregated partially on
    the map side, so a term found everywhere does not skew the shuffle.
    """
    terms = explode_values(docs, F.array_distinct(body_terms(text_col)), "term")
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(docs: DataFrame, total_documents: int | None = None,
                               text_col: str = "body") -> DataFrame:
    """``term, idf`` with ``idf = -ln(df / N)``.

    ``N`` defaults to the number of rows of ``docs``, term-less ones included.
    A given ``N`` must be positive; one below ``df`` yields a negative idf.
    """
    total = document_total(docs, total_documents)
    return document_frequency(docs, text_col).select("term", idf_of("df", total).alias("idf"))


def tfidf_join(tf: DataFrame, idf: DataFrame, id_col: str = "doc_id", idf_unique: bool = False) -> DataFrame:
    """``term, doc_id, tfidf`` for every TF row (left join on the exact term).

    A term without an IDF row scores 0; several IDF rows of one term count
    once, with the largest value. IDF terms without TF rows give nothing.
    The join strategy is left to the optimizer: the vocabulary grows with the
    corpus, so the IDF side is broadcast only when adaptive execution measures
    it small. ``idf_unique=True`` skips the per-term reduction when the IDF
    rows are known to hold each term once (as computed here).
    """
    best = idf.select("term", "idf") if idf_unique else idf.groupBy("term").agg(F.max("idf").alias("idf"))
    joined = tf.join(best, "term", "left")
    extra = [c for c in tf.columns if c not in ("term", id_col, "tf")]
    return joined.select("term", id_col, (F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("tfidf"), *extra)


def top_documents_per_term(tf: DataFrame, k: int = DEFAULT_TOP_K, id_col: str = "doc_id") -> DataFrame:
    """``term, doc_id, tf, rank``: each term's ``k`` highest-TF documents.

    Ties in tf go to the smaller doc_id. The row-number filter becomes a
    partial group limit before the shuffle, so no term sends more than ``k``
    rows per input partition, however common it is.
    """
    w = Window.partitionBy("term").orderBy(F.col("tf").desc(), F.col(id_col).asc())
    ranked = tf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("term", id_col, "tf", F.col("rank").cast("int").alias("rank"))


def tfidf_top_documents(docs: DataFrame, k: int = DEFAULT_TOP_K, total_documents: int | None = None,
                        text_col: str = "body", id_col: str = "doc_id", dfs: DataFrame | None = None) -> DataFrame:
    """``term, doc_id, tfidf, rank``: the per-term index of best documents.

    One lazy plan: TF per row, the top ``k`` per term by TF, then the product
    with IDF. Ranking is by TF, not by the product. Only the kept rows meet the
    join, and both join sides arrive hash-partitioned by term. ``dfs`` are the
    documents' frequencies, if they are known already.
    """
    top = top_documents_per_term(term_frequency(docs, text_col, id_col), k, id_col)
    dfs = document_frequency(docs, text_col) if dfs is None else dfs
    idf = dfs.select("term", idf_of("df", document_total(docs, total_documents)).alias("idf"))
    scored = tfidf_join(top.select("term", id_col, "tf", "rank"), idf, id_col, idf_unique=True)
    return scored.select("term", id_col, "tfidf", "rank")


def document_weights(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id",
                     total_documents: int | None = None) -> DataFrame:
    """``term, doc_id, weight``: tf * idf for every document row and distinct
    term. The IDF table is stored first, so that a common term's rows can be
    split among tasks."""
    tf = term_frequency(docs, text_col, id_col)
    idf = stored(inverse_document_frequency(docs, total_documents, text_col), "idf")
    return tfidf_join(tf, idf, id_col, idf_unique=True).withColumnRenamed("tfidf", "weight")


def _leading_terms(docs: DataFrame, idf: DataFrame, k: int, text_col: str, id_col: str) -> DataFrame:
    """The ``term_frequency`` rows that may be among a document's ``k`` best by
    tf * idf: its ``k`` best of the ``COMMON_TERMS`` most common terms, which
    make up nearly all rows, and all rarer ones."""
    common = idf.orderBy("idf", "term").limit(COMMON_TERMS).toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((common["term"].combine_chunks(), common["idf"].to_numpy()))

    @F.arrow_udf("array<struct<term:string,n:bigint>>")
    def leading(runs: pa.Array, max_n: pa.Array) -> pa.Array:
        names, values = sent.value
        lengths, items = runs.value_lengths().to_numpy(), runs.flatten()
        owner = np.repeat(np.arange(len(runs)), lengths)
        place = pc.index_in(items.field(0), value_set=names).fill_null(-1).to_numpy()
        tf = items.field(1).to_numpy() * 0.5 / max_n.to_numpy()[owner] + 0.5
        weight = np.where(place < 0, np.inf, tf * np.append(values, 0.0)[place])
        # The sort is stable and the runs are in order of their terms, so ties are too.
        order = np.lexsort((-weight, owner))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rarer = np.bincount(owner[place < 0], minlength=len(runs))
        kept = order[rank < rarer[owner] + k]
        ends = np.append(0, np.cumsum(np.minimum(lengths, rarer + k))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), items.take(pa.array(kept)))

    runs = with_term_runs(docs.select(id_col, text_col), text_col)
    rows = explode_runs(runs.select(id_col, "max_n", leading("runs", "max_n").alias("runs")), (id_col, "max_n"))
    return rows.select("term", id_col, augmented_tf("n", "max_n").alias("tf"))


def top_terms_per_document(docs: DataFrame, k: int = DEFAULT_TOP_K, text_col: str = "body",
                           id_col: str = "doc_id") -> DataFrame:
    """``doc_id, rank, term, tfidf``: each document's ``k`` best terms.

    Terms are ordered by tf * idf descending, then by term in byte order.
    Expects one row per doc_id. Terms that can't be among the best are left out
    within the document's row, so that few rows are sorted and shuffled.
    """
    idf = stored(inverse_document_frequency(docs, None, text_col), "idf")
    weights = tfidf_join(_leading_terms(docs, idf, k, text_col, id_col), idf, id_col, idf_unique=True).withColumnRenamed("tfidf", "weight")
    w = Window.partitionBy(id_col).orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(id_col, F.col("rank").cast("int").alias("rank"), "term", F.col("weight").alias("tfidf"))


def document_vector_norms(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_distinct, norm``: Euclidean length of each TF-IDF vector.

    Expects one row per doc_id. Documents without terms get 0 and 0.0.
    """
    weights = document_weights(docs, text_col, id_col)
    sums = weights.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )
    empty = docs.where(F.size(body_terms(text_col)) == 0).select(
        id_col, F.lit(0).cast("long").alias("n_distinct"), F.lit(0.0).alias("norm"))
    return sums.unionByName(empty)


def group_top_terms(docs: DataFrame, group_col: str, k: int = DEFAULT_TOP_K,
                    text_col: str = "body") -> DataFrame:
    """``group, rank, term, tfidf, n``: TF-IDF where each group is one document.

    All documents of a group pool their terms: ``n`` sums a term's counts,
    ``max_n`` is the group's largest ``n``, ``N`` counts the groups and ``df``
    the groups containing the term. Counts are aggregated partially before the
    shuffle and stored once (checkpoint) for its three uses; the tables they
    are joined with are stored too, so that a large group is split among tasks. The final
    per-group ranking is cut to ``k`` rows per input partition before it
    moves, so one group holding a large share of all documents does not
    overload a task.
    """
    grouped = docs.where(F.col(group_col).isNotNull())
    occurrences = explode_values(grouped, body_terms(text_col), "term", (group_col,))
    counts = checkpointed(occurrences.groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("n")))
    largest = stored(counts.groupBy(group_col).agg(F.max("n").alias("max_n")), "largest-counts")
    total = grouped.select(F.count_distinct(group_col)).scalar()
    dfs = stored(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "group-frequencies")
    scored = (counts.join(largest, group_col)
              .join(dfs, "term")
              .select(group_col, "term", "n",
                      (augmented_tf("n", "max_n") * idf_of("df", total)).alias("tfidf")))
    w = Window.partitionBy(group_col).orderBy(F.col("tfidf").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group_col, F.col("rank").cast("int").alias("rank"), "term", "tfidf", "n")
