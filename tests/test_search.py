"""Suggestions, words close together and releases, against plain versions."""

from __future__ import annotations

import os
import re

import pytest
from wordloom.plans import reviews
from wordloom.sources.releases import Releases
from wordloom.sources.tables import read_table


def terms(text: str | None) -> list[str]:
    return [t for t in re.sub("[\t\r\n]", " ", text or "").split(" ") if t]


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one code point."""
    a, b = sorted((a, b), key=len)
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


@pytest.fixture(scope="module")
def texts(spark, tiny_root) -> dict[int, list[str]]:
    return {r.doc_id: terms(r.body) for r in reviews.current_reviews(spark, tiny_root).collect()}


@pytest.fixture(scope="module")
def asked(spark, tiny_root) -> dict[int, list[str]]:
    rows = read_table(spark, tiny_root, "lookups").collect()
    return {r.lookup_id: sorted({t for t in (r.query_text or "").split(" ") if t}) for r in rows}


def test_releases_are_published_whole(spark, scratch):
    releases = Releases(spark, scratch)
    for n in (1, 2, 3):
        releases.publish({"a": spark.range(n), "b": spark.range(10 * n)})
    failing = spark.range(5).selectExpr("assert_true(id < 0, 'stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        releases.publish({"a": spark.range(4), "b": failing})
    assert [releases.read(t, back).count() for t in "ab" for back in (0, 1)] == [3, 2, 30, 20]
    assert len(releases.retired()) == 1 and not os.path.exists(releases.retired()[0])
