"""Learned jobs over the current review documents: a naive Bayes model of the
rating from review terms, and its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.functions.numeric import presented
from wordloom.operators import bayes
from wordloom.plans.reviews import ON_LATEST, current_reviews
from wordloom.session import stored

_MODEL_CTES = ON_LATEST + """,
train AS (SELECT rid, rating FROM tokens WHERE rating IS NOT NULL AND len(tl) > 0),
tc AS (SELECT rating, term, sum(n) AS cnt FROM counts WHERE rating IS NOT NULL GROUP BY ALL),
classes AS (SELECT rating, count(*) AS d_c FROM train GROUP BY rating),
totals AS (SELECT rating, sum(cnt) AS total_c FROM tc GROUP BY rating),
vocab AS (SELECT DISTINCT term FROM tc),
model AS (
  SELECT rating, CAST(NULL AS VARCHAR) AS term,
         ln(CAST(d_c AS DOUBLE) / (SELECT sum(d_c) FROM classes)) AS log_prob
  FROM classes
  UNION ALL
  SELECT k.rating, v.term,
         ln(CAST(coalesce(tc.cnt, 0) + 1 AS DOUBLE) / CAST(t.total_c + (SELECT count(*) FROM vocab) AS DOUBLE))
  FROM classes k CROSS JOIN vocab v JOIN totals t ON t.rating = k.rating
  LEFT JOIN tc ON tc.rating = k.rating AND tc.term = v.term)"""

NAIVE_BAYES_RATING_MODEL_SQL = "WITH" + _MODEL_CTES.removeprefix("WITH") + """
SELECT rating, term, round(log_prob + 0.0, 6) AS log_prob FROM model"""
NAIVE_BAYES_RATING_PREDICTIONS_SQL = "WITH" + _MODEL_CTES.removeprefix("WITH") + """,
scored AS (
  SELECT c.doc_id, m.rating, sum(c.n * m.log_prob) AS s
  FROM counts c JOIN model m ON m.term = c.term GROUP BY ALL),
every AS (
  SELECT d.doc_id, m.rating, m.log_prob AS prior
  FROM (SELECT DISTINCT doc_id FROM counts) d CROSS JOIN (SELECT * FROM model WHERE term IS NULL) m),
final AS (
  SELECT e.doc_id, e.rating, e.prior + coalesce(s.s, 0.0) AS score
  FROM every e LEFT JOIN scored s ON s.doc_id = e.doc_id AND s.rating = e.rating)
SELECT doc_id, CAST(rating AS INTEGER) AS predicted_rating, round(score + 0.0, 6) AS score FROM final
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, rating) = 1"""


def rated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, rating, body`` of the current reviews, stored for their several uses."""
    return stored(current_reviews(spark, root).select("doc_id", "rating", "body"), "rated-reviews")


def rating_model(docs: DataFrame) -> DataFrame:
    """Train on the rated ones of ``docs``, store the model, return it read back."""
    return stored(bayes.train(docs), "nb-model")


def naive_bayes_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Class priors and per-term log likelihoods: rating, term, log_prob."""
    return rating_model(rated_reviews(spark, root)).select("rating", "term", presented("log_prob").alias("log_prob"))


def naive_bayes_rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating of every current review with a term: doc_id, predicted_rating, score."""
    docs = rated_reviews(spark, root)
    predicted = bayes.predict(rating_model(docs), docs)
    return predicted.select("doc_id", "predicted_rating", presented("score").alias("score"))
