"""Text folders: line reading, corpus records, TSV writing and sorted parts.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest

from wordloom.plans import jobs


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_word_count_job_on_files(spark, scratch):
    _write(os.path.join(scratch, "wc", "a.txt"), b"x y x\n\n")
    _write(os.path.join(scratch, "wc", "_skip.txt"), b"x x x\n")
    out = os.path.join(scratch, "wc-out")
    jobs.word_count_job(spark, os.path.join(scratch, "wc"), out)
    jobs.word_count_job(spark, os.path.join(scratch, "wc"), out)
    got = {r["word"]: r["n"] for r in jobs.read_word_counts(spark, out).collect()}
    assert got == {"x": 2, "y": 1, "": 1}


def test_idf_job_refuses_non_positive_total(spark, scratch):
    with pytest.raises(ValueError):
        jobs.inverse_document_frequency_job(spark, "unused", os.path.join(scratch, "o"), total_documents=0)


def test_corpus_job_on_files(spark, scratch):
    _write(os.path.join(scratch, "corpus", "p0"), b"1\tx a a b\n2\tx a c c c c\nbad line\n3\tx  b\n4\tx\n")
    ranked = jobs.corpus_files_to_tfidf_job(spark, os.path.join(scratch, "corpus"), os.path.join(scratch, "run"))
    got = {(r["term"], r["rank"]): r["doc_id"] for r in ranked.collect()}
    assert got[("a", 1)] == 1 and got[("c", 1)] == 2 and got[("x", 4)] == 2
    rejected = spark.read.parquet(os.path.join(scratch, "run", "intake", "outcome=rejected")).collect()
    assert [r["record"] for r in rejected] == ["bad line"]


def test_join_job_returns_what_it_keeps(spark, scratch):
    """The stored scores are read once, not again for the returned rows."""
    from wordloom.plans import jobs

    _write(os.path.join(scratch, "tf", "part-0"), b"a\t1\t1.0\na\t2\t0.75\n")
    _write(os.path.join(scratch, "idf", "part-0"), b"a\t2.0\n")
    ranked = jobs.tfidf_join_job(spark, os.path.join(scratch, "tf"), os.path.join(scratch, "idf"), os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in ranked.collect()) == [("a", 1, 2.0, 1), ("a", 2, 1.5, 2)]
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()
