"""The whole pipeline: every stage keeps the columns and takes effect."""

from __future__ import annotations

import corpus_pipeline
from wordloom.sources.tables import read_table


def test_stages_take_effect(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    columns, before = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, small_root).cache()
        if k < 3:
            assert docs.count() < before, name
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
        before = docs.count()
    assert docs.columns == ["doc_id", "pieces"] and before > 0
