"""Spelling suggestions: the closest terms of a vocabulary for terms it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SUGGESTIONS = 3


def _shortened(word: str) -> Column:
    """A word and all that is left of it without one of its code points. Two
    words that are one edit apart have one of these in common."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda k: F.concat(
        F.substr(word, F.lit(1), k - 1), F.substr(word, k + 1))))


def suggest_terms(asked: DataFrame, vocabulary: DataFrame, k: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """``*asked, rank, suggestion, distance, df``: for each row of ``asked``
    (distinct ``term`` values) that the ``term, df`` rows of ``vocabulary``
    lack, its ``k`` closest ones.

    Once both are lower-cased, a suggestion equals the term (distance 0) or
    has one code point inserted, deleted or replaced (1). Close ones come
    first, then frequent ones, then by byte order. Terms are joined on their
    shortened forms, so no term meets all others.
    """
    unknown = asked.join(vocabulary.select("term"), "term", "left_anti").withColumn("word", F.lower("term"))
    lengths = unknown.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    known = vocabulary.select(F.col("term").alias("suggestion"), "df", F.lower("term").alias("near"))
    known = known.where(F.length("near").between((lengths[0] or 1) - 1, (lengths[1] or 0) + 1))
    pairs = unknown.select("*", F.explode(_shortened("word")).alias("form")).join(
        known.select("*", F.explode(_shortened("near")).alias("form")), "form").drop("form").distinct()
    close = pairs.withColumn("distance", F.levenshtein("word", "near")).where("distance <= 1")
    order = Window.partitionBy("term").orderBy("distance", F.desc("df"), "suggestion")
    ranked = close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*asked.columns, "rank", "suggestion", "distance", "df")
