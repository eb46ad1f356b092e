"""Streaming jobs: restarts resume from the checkpoint and count every row once.

Input lines and changes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from wordloom.operators import counts
from wordloom.session import fresh_path
from wordloom.streaming import totals
from wordloom.streaming.totals import StreamTotals

LINE_SCHEMA = "path string, line_no long, line string"


def _drop_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_parts_of_many_batches_are_merged(spark, monkeypatch):
    monkeypatch.setattr(totals, "MERGED_PARTS", 2)
    table = StreamTotals(spark, fresh_path(spark, "t-parts"), "word string, n long", "n")
    assert table.read().collect() == []
    for batch in (0, 1, 2, 3, 1, 3, 4):
        table.add(batch, spark.createDataFrame([("x", 1), (f"w{batch}", 2)], "word string, n long"))
    assert {r.word: r.n for r in table.read().collect()} == {"x": 5} | {f"w{b}": 2 for b in range(5)}
    assert [(p.first, p.last) for p in table._parts()] == [(0, 3), (4, 4)]
