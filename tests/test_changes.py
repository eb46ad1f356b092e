"""Document versions and change merges on hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wordloom.operators import versions

REVIEW_SCHEMA = ("doc_id long, movie_id long, rating int, posted_at timestamp, ingested_at timestamp, "
                 "source_path string, body string")
UPDATE_SCHEMA = "change_id long, doc_id long, op string, changed_at timestamp, movie_id long, rating int, body string"

T0 = dt.datetime(2024, 1, 1)


def t(days):
    return T0 + dt.timedelta(days=days)


def test_latest_version_tie_breaks(spark):
    rows = [
        (1, 10, 5, t(0), t(1), "p", "old"),
        (1, 10, 5, t(0), t(2), "p", "new"),
        (2, None, 5, t(0), t(1), "p", None),
        (2, None, 5, t(0), t(1), "p", "b"),
        (3, None, None, t(0), t(1), "p", "x"),
        (3, 1, None, t(0), t(1), "p", "x"),
        (4, 1, 1, t(0), t(1), "p", "same"),
        (4, 1, 1, t(0), t(1), "p", "same"),
    ]
    latest = versions.latest_versions(spark.createDataFrame(rows, REVIEW_SCHEMA))
    got = {r["doc_id"]: (r["movie_id"], r["body"]) for r in latest.collect()}
    assert got == {1: (10, "new"), 2: (None, "b"), 3: (1, "x"), 4: (1, "same")}


BASE = [(1, 1, 5, t(0), t(1), "p", "one"), (2, 1, 5, t(0), t(1), "p", "two"), (3, 1, 5, t(0), t(1), "p", "three")]
FEED = [
    (10, 1, "upsert", t(5), 2, 7, "one v2"),
    (10, 1, "upsert", t(5), 2, 7, "one v2"),
    (11, 2, "delete", t(5), None, None, None),
    (12, 4, "upsert", t(6), 3, None, "four"),
    (13, 3, "delete", t(6), None, None, None),
    (14, 3, "upsert", t(7), 1, 1, "three again"),
    (15, 9, "delete", t(7), None, None, None),
]


def test_batch_merge_matches_store(spark):
    base = spark.createDataFrame(BASE, REVIEW_SCHEMA)
    merged = versions.apply_changes(base, spark.createDataFrame(FEED, UPDATE_SCHEMA))
    got = {r["doc_id"]: (r["body"], r["origin"], r["posted_at"]) for r in merged.collect()}
    assert got == {1: ("one v2", "change", t(0)), 3: ("three again", "change", t(0)), 4: ("four", "change", None)}


ROW = "term string, n long"


def _rows(table, **which):
    return sorted(map(tuple, table.read(**which).collect()))
