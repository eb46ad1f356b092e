"""Approximate corpus statistics over the review and text-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import sketches
from wordloom.plans.lines import text_lines
from wordloom.plans.reviews import review_docs, reviews


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct terms: distinct_terms_est."""
    return sketches.vocabulary_size(review_docs(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated hundred most frequent words of the text lines: word, n_est."""
    return sketches.top_words(text_lines(spark, root))


def approx_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Estimated df of every term: term, df_est."""
    return sketches.document_frequency_estimates(review_docs(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90, p99 and the exact maximum document length."""
    return sketches.length_quantiles(review_docs(spark, root))


def sampled_idf(spark: SparkSession, root: str) -> DataFrame:
    """IDF estimated from a random tenth of the review rows: term, idf_est."""
    sample_input = reviews(spark, root).select("doc_id", "body")
    return sketches.sampled_idf(sample_input)
