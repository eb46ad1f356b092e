"""Tokenizing operators and per-document term runs.

Per-document statistics (a term's count ``n`` and the document's largest count
``max_n``) are computed inside each row: the document's terms are sorted, runs
of equal terms are measured, and one row per distinct term is emitted. This
needs no shuffle and no synthetic row key, so repeated rows with one doc_id
stay separate documents and a retried task always yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms, line_tokens


def explode_values(df: DataFrame, array: Column, alias: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``array``: ``*keep, alias``.

    Uses ``explode_outer`` plus a null filter rather than ``explode``: for a
    plain explode the optimizer derives a ``size(array) > 0`` filter and
    pushes it below the projection, which would compute the array twice.
    """
    exploded = df.select(*keep, F.explode_outer(array).alias(alias))
    return exploded.where(F.col(alias).isNotNull())

def tokenize(lines: DataFrame, line_col: str = "line", keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token of each line: ``*keys, pos`` (1-based), ``word``.

    Keeps leading and inner empty tokens; an empty line gives one empty token.
    """
    exploded = lines.select(*keys, F.posexplode_outer(line_tokens(line_col)).alias("pos", "word"))
    return exploded.where(F.col("word").isNotNull()).select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), "word")


def line_token_counts(lines: DataFrame, line_col: str = "line",
                      keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """``*keys, n_tokens``: the number of tokens of every line."""
    return lines.select(*keys, F.size(line_tokens(line_col)).cast("int").alias("n_tokens"))


def document_terms(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """One ``(doc_id, term)`` row per term occurrence; empty tokens dropped."""
    return explode_values(docs, body_terms(text_col), "term", (id_col,))


def distinct_terms(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """One ``(doc_id, term)`` row per document row and distinct term in it."""
    return explode_values(docs, F.array_distinct(body_terms(text_col)), "term", (id_col,))


def with_term_runs(docs: DataFrame, text_col: str = "body", runs_col: str = "runs") -> DataFrame:
    """Add ``runs`` (array of ``struct<term, n>``, sorted by term) and ``max_n``.

    ``max_n`` is 0 for a document without terms. Rows keep all their columns.
    """
    sorted_terms = "__sorted"
    starts = "__starts"
    out = docs.withColumn(sorted_terms, F.sort_array(body_terms(text_col)))
    size = F.size(sorted_terms)
    run_starts = F.filter(
        F.sequence(F.lit(1), size),
        lambda i: (i == 1) | (F.element_at(sorted_terms, i) != F.element_at(sorted_terms, i - 1)),
    )
    out = out.withColumn(starts, F.when(size > 0, run_starts).otherwise(F.array().cast("array<int>")))
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(size + 1))
    runs = F.zip_with(
        starts, ends,
        lambda a, b: F.struct(F.element_at(sorted_terms, a).alias("term"), (b - a).cast("long").alias("n")),
    )
    out = out.withColumn(runs_col, F.when(size > 0, runs).otherwise(F.array().cast("array<struct<term:string,n:bigint>>")))
    out = out.withColumn("max_n", F.coalesce(F.array_max(F.transform(runs_col, lambda r: r["n"])), F.lit(0).cast("long")))
    return out.drop(sorted_terms, starts)


def explode_runs(docs_with_runs: DataFrame, keep: tuple[str, ...], runs_col: str = "runs") -> DataFrame:
    """One row per document row and distinct term: ``*keep, term, n``."""
    exploded = explode_values(docs_with_runs, F.col(runs_col), "__run", keep)
    return exploded.select(*keep, F.col("__run.term").alias("term"), F.col("__run.n").alias("n"))


def term_counts(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, term, n``: each term's count within each document row."""
    return explode_runs(with_term_runs(docs.select(id_col, text_col), text_col), (id_col,))


def max_term_count(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, term, n, max_n``: term counts with the document's largest count."""
    runs = with_term_runs(docs.select(id_col, text_col), text_col)
    return explode_runs(runs, (id_col, "max_n")).select(id_col, "term", "n", "max_n")
