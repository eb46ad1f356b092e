"""Counting operators: word counts, corpus profiles and vocabulary reports.

Every aggregation here is a built-in Spark aggregate, combined partially on
the map side before the shuffle, so a word found on every line costs one
partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms, line_tokens
from wordloom.operators.tokens import explode_runs, explode_values, with_term_runs

DEFAULT_TOP_WORDS = 100

# Code point classes of term_anomalies, as Java regular expressions.
OUTSIDE_PRINTABLE_ASCII = "[^\\x21-\\x7E]"
CONTROL_CHARACTER = "[\\x00-\\x1F\\x7F-\\x9F]"
NON_ASCII = "[^\\x00-\\x7F]"


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: occurrences of every token over all lines (line rule)."""
    words = explode_values(lines, line_tokens(line_col), "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame, line_col: str = "line", file_col: str = "path") -> DataFrame:
    """``path, word, n``: word counts kept apart per input file."""
    words = explode_values(lines, line_tokens(line_col), "word", (file_col,))
    return words.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("n"))


def casefold_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n`` where each token is first lower-cased.

    Spark's ``lower`` applies the locale-independent full Unicode lower-case
    mapping; nothing else (accents, width, normalization) is changed.
    """
    words = explode_values(lines, line_tokens(line_col), "word")
    return words.select(F.lower("word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = DEFAULT_TOP_WORDS) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by byte order.

    The sort-and-limit keeps ``k`` rows per partition before merging, so only
    ``k`` rows ever reach the final ranking step.
    """
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def line_length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_tokens, lines``: how many lines have each token count."""
    sizes = lines.select(F.size(line_tokens(line_col)).cast("int").alias("n_tokens"))
    return sizes.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("lines"))


def document_profile(docs: DataFrame, text_col: str = "body",
                     keep: tuple[str, ...] = ("doc_id", "ingested_at")) -> DataFrame:
    """``*keep, n_terms, n_distinct, max_n`` for every document row, no shuffle."""
    runs = with_term_runs(docs.select(*keep, text_col), text_col)
    return runs.select(
        *keep,
        F.size(body_terms(text_col)).cast("long").alias("n_terms"),
        F.size("runs").cast("long").alias("n_distinct"),
        F.col("max_n").cast("long").alias("max_n"),
    )


def document_lengths(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``n_terms`` of every document row."""
    return docs.select(F.size(body_terms(text_col)).cast("long").alias("n_terms"))


def corpus_summary(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """One row: documents, distinct_doc_ids, empty_documents, term_occurrences,
    distinct_terms, max_document_terms and mean_document_terms.

    The vocabulary size is exact: a distinct count over the exploded terms,
    which Spark runs as a partial dedup, a shuffle by term and a count.
    """
    sized = docs.select(id_col, F.size(body_terms(text_col)).cast("long").alias("n_terms"))
    vocabulary = (explode_values(docs, body_terms(text_col), "term")
                  .agg(F.count_distinct("term")).scalar())
    return sized.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(id_col).alias("distinct_doc_ids"),
        F.count(F.when(F.col("n_terms") == 0, F.lit(1))).alias("empty_documents"),
        F.coalesce(F.sum("n_terms"), F.lit(0)).cast("long").alias("term_occurrences"),
        vocabulary.cast("long").alias("distinct_terms"),
        F.coalesce(F.max("n_terms"), F.lit(0)).cast("long").alias("max_document_terms"),
        (F.coalesce(F.sum("n_terms"), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("mean_document_terms"),
    )


def document_frequency_histogram(dfs: DataFrame) -> DataFrame:
    """``df, terms``: how many terms have each document frequency."""
    return dfs.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))


def hapax_terms(docs: DataFrame, text_col: str = "body", id_col: str = "doc_id") -> DataFrame:
    """``term, doc_id, n`` for terms found in exactly one document row.

    One aggregation by term carries the count of rows and, for the single
    row, its doc_id and count; no per-term row lists are ever built.
    """
    runs = with_term_runs(docs.select(id_col, text_col), text_col)
    counts = explode_runs(runs, (id_col,))
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.max(id_col).alias(id_col), F.max("n").alias("n"))
    return per_term.where(F.col("df") == 1).select("term", id_col, "n")


def term_anomalies(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``term, df, has_control, has_non_ascii`` for terms holding any code
    point outside U+0021..U+007E, as stored in the text.

    The filter runs before the shuffle, so only unusual terms are counted.
    """
    terms = explode_values(docs, F.array_distinct(body_terms(text_col)), "term")
    unusual = terms.where(F.col("term").rlike(OUTSIDE_PRINTABLE_ASCII))
    dfs = unusual.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfs.select(
        "term", "df",
        F.col("term").rlike(CONTROL_CHARACTER).alias("has_control"),
        F.col("term").rlike(NON_ASCII).alias("has_non_ascii"),
    )


def rating_term_counts(docs: DataFrame, text_col: str = "body", rating_col: str = "rating") -> DataFrame:
    """``rating, term, docs, occurrences`` over rows with a rating."""
    rated = docs.where(F.col(rating_col).isNotNull())
    runs = with_term_runs(rated.select(rating_col, text_col), text_col)
    counts = explode_runs(runs, (rating_col,))
    return counts.groupBy(rating_col, "term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").cast("long").alias("occurrences"))
