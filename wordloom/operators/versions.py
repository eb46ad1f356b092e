"""Document versions: deduplicating deliveries and merging change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ("doc_id", "movie_id", "rating", "posted_at", "ingested_at", "source_path", "body")
DOCUMENT_COLUMNS = ("doc_id", "movie_id", "rating", "body", "posted_at", "updated_at", "origin")

# Order that decides between two deliveries of one document: the latest
# arrival wins; equal arrivals are settled by the content fields, compared
# with nulls lowest and strings in UTF-8 byte order.
VERSION_ORDER = ("ingested_at", "body", "rating", "movie_id", "posted_at", "source_path")


def latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per doc_id: the delivery greatest by ``VERSION_ORDER``.

    A single ``max`` over a struct per doc_id: the aggregate combines rows on
    the map side first, so redeliveries collapse before the shuffle.
    """
    ordered = F.struct(*[F.col(c) for c in VERSION_ORDER])
    best = reviews.groupBy("doc_id").agg(F.max(ordered).alias("v"))
    return best.select("doc_id", *[F.col(f"v.{c}").alias(c) for c in REVIEW_COLUMNS if c != "doc_id"]) \
        .select(*REVIEW_COLUMNS)


def write_keyed(docs: DataFrame, path: str, key: str = "doc_id", mode: str = "overwrite") -> None:
    """Store documents as a parquet table keyed by ``key``: rows hash-
    partitioned on the key and sorted by it within each file, so a reader
    finds one key's row in one file and min/max statistics prune the rest."""
    docs.repartition(key).sortWithinPartitions(key).write.mode(mode).parquet(path)


def last_changes(updates: DataFrame) -> DataFrame:
    """One row per doc_id: its change greatest by (changed_at, change_id).

    Rows sharing a change_id are copies of one change, so they collapse in
    the same ``max``. Columns: doc_id, changed_at, change_id, op, movie_id,
    rating, body.
    """
    change = F.struct("changed_at", "change_id", "op", "movie_id", "rating", "body")
    last = updates.groupBy("doc_id").agg(F.max(change).alias("c"))
    return last.select("doc_id", "c.changed_at", "c.change_id", "c.op", "c.movie_id", "c.rating", "c.body")


def _merged_row(base_present, change_present) -> list:
    return [
        F.when(change_present, F.col("c_movie_id")).otherwise(F.col("movie_id")).alias("movie_id"),
        F.when(change_present, F.col("c_rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(change_present, F.col("c_body")).otherwise(F.col("body")).alias("body"),
        F.col("posted_at"),
        F.when(change_present, F.col("changed_at")).otherwise(F.col("ingested_at")).alias("updated_at"),
        F.when(change_present, F.lit("change")).otherwise(F.lit("base")).alias("origin"),
    ]


def apply_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a change feed into documents keyed by doc_id.

    Only the last change of a document decides its state: an upsert sets
    movie_id, rating and body (nulls included) and creates the document if
    needed; a delete removes it. ``posted_at`` is the base's (null for a new
    document); ``updated_at`` is the deciding change's time, else the base's
    ``ingested_at``; ``origin`` tells whether a change applied.

    ``base`` needs doc_id, movie_id, rating, body, posted_at, ingested_at.
    Redelivered changes count once, so applying the same feed twice gives
    the same result.
    """
    last = last_changes(updates).select(
        "doc_id", "changed_at", "op",
        F.col("movie_id").alias("c_movie_id"), F.col("rating").alias("c_rating"), F.col("body").alias("c_body"))
    docs = base.select("doc_id", "movie_id", "rating", "body", "posted_at", "ingested_at",
                       F.lit(True).alias("in_base"))
    merged = docs.join(last, "doc_id", "full_outer")
    changed = F.col("op").isNotNull()
    kept = merged.where(~changed | (F.col("op") == "upsert"))
    return kept.select("doc_id", *_merged_row(F.col("in_base").isNotNull(), changed))
