"""Exact semantics of tokenizing and scoring on small hand-made inputs.

All documents and lines below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from wordloom.operators import bayes, counts, scoring, tokens

DOC_SCHEMA = "doc_id long, body string"


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    (" a", ["", "a"], ["a"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], []),
    ("   ", [], []),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("tab\tinside nbsp", ["tab\tinside nbsp"], ["tab", "inside nbsp"]),
]


@pytest.mark.parametrize("line,line_rule,body_rule", TOKEN_CASES)
def test_token_rules(spark, line, line_rule, body_rule):
    lines = spark.createDataFrame([("f", 1, line)], "path string, line_no long, line string")
    got = [r["word"] for r in tokens.tokenize(lines).orderBy("pos").collect()]
    assert got == line_rule
    n = tokens.line_token_counts(lines).first()["n_tokens"]
    assert n == len(line_rule)
    terms = [r["term"] for r in tokens.document_terms(_docs(spark, [(1, line)])).collect()]
    assert terms == body_rule


def test_positions_rebuild_the_line(spark):
    text = "  x  y z   "
    lines = spark.createDataFrame([("f", 1, text)], "path string, line_no long, line string")
    words = [r["word"] for r in tokens.tokenize(lines).orderBy("pos").collect()]
    assert " ".join(words) == text.rstrip(" ")


def test_end_to_end_small_corpus(spark):
    docs = _docs(spark, [(1, "x a a b"), (2, "x a c c c c"), (3, "x  b"), (4, "x")])
    got = {(r["term"], r["rank"]): (r["doc_id"], r["tfidf"])
           for r in scoring.tfidf_top_documents(docs).collect()}
    ln2, ln4 = math.log(2), math.log(4)
    want = {
        ("a", 1): (1, ln2), ("a", 2): (2, 0.625 * ln2),
        ("b", 1): (3, ln2), ("b", 2): (1, 0.75 * ln2),
        ("c", 1): (2, ln4),
        ("x", 1): (3, 0.0), ("x", 2): (4, 0.0), ("x", 3): (1, 0.0), ("x", 4): (2, 0.0),
    }
    assert set(got) == set(want)
    for key, (doc, score) in want.items():
        assert got[key][0] == doc
        assert math.isclose(got[key][1], score, abs_tol=1e-15)


def test_empty_tokens_do_not_raise_max_n(spark):
    rows = scoring.term_frequency(_docs(spark, [(1, "a     b")])).collect()
    assert sorted((r["term"], r["tf"]) for r in rows) == [("a", 1.0), ("b", 1.0)]


def test_repeated_ids_are_separate_documents(spark):
    docs = _docs(spark, [(1, "a a b"), (1, "b")])
    tf = sorted((r["term"], r["doc_id"], r["tf"]) for r in scoring.term_frequency(docs).collect())
    assert tf == [("a", 1, 1.0), ("b", 1, 0.75), ("b", 1, 1.0)]
    dfs = {r["term"]: r["df"] for r in scoring.document_frequency(docs).collect()}
    assert dfs == {"a": 1, "b": 2}


def test_given_total_below_df_gives_negative_idf(spark):
    docs = _docs(spark, [(1, "a"), (2, "a")])
    idf = scoring.inverse_document_frequency(docs, total_documents=1).first()["idf"]
    assert idf == pytest.approx(-0.6931471805599453, abs=1e-15)


def test_non_positive_total_is_refused(spark):
    docs = _docs(spark, [(1, "a")])
    with pytest.raises(ValueError):
        scoring.inverse_document_frequency(docs, total_documents=0)


def test_term_in_every_document_has_zero_idf(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a")])
    idf = {r["term"]: r["idf"] for r in scoring.inverse_document_frequency(docs).collect()}
    assert idf["a"] == 0.0


def _tf(spark, rows):
    return spark.createDataFrame(rows, "term string, doc_id long, tf double")


def _idf(spark, rows):
    return spark.createDataFrame(rows, "term string, idf double")


def test_join_without_idf_scores_zero(spark):
    out = scoring.tfidf_join(_tf(spark, [("a", 1, 0.75)]), _idf(spark, [("b", 2.0)])).collect()
    assert [(r["term"], r["doc_id"], r["tfidf"]) for r in out] == [("a", 1, 0.0)]


def test_join_uses_largest_of_repeated_idf(spark):
    out = scoring.tfidf_join(_tf(spark, [("a", 1, 0.75)]), _idf(spark, [("a", 1.0), ("a", 2.0)])).collect()
    assert [(r["term"], r["doc_id"], r["tfidf"]) for r in out] == [("a", 1, 1.5)]


def test_ranking_is_by_tf_not_by_product(spark):
    top = scoring.top_documents_per_term(_tf(spark, [("a", 1, 1.0), ("a", 2, 0.75)]), k=1)
    out = scoring.tfidf_join(top, _idf(spark, [("a", -1.0)])).collect()
    assert [(r["term"], r["doc_id"], r["tfidf"]) for r in out] == [("a", 1, -1.0)]


def test_ties_go_to_smaller_doc_ids(spark):
    docs = _docs(spark, [(i, "a") for i in range(12, 0, -1)])
    rows = scoring.top_documents_per_term(scoring.term_frequency(docs)).orderBy("rank").collect()
    assert [r["doc_id"] for r in rows] == list(range(1, 11))
    assert [r["rank"] for r in rows] == list(range(1, 11))


def test_top_k_plan_limits_before_the_shuffle(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a")])
    plan = scoring.top_documents_per_term(scoring.term_frequency(docs))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rating_prediction_does_not_multiply_terms_by_ratings(spark):
    docs = spark.createDataFrame([(1, 3, "a b"), (2, 8, "a c c"), (3, None, "c"), (4, None, "z"), (5, 3, "")], "doc_id long, rating int, body string")
    predicted = bayes.predict(bayes.train(docs), docs)
    rows = {r["doc_id"]: (r["predicted_rating"], r["score"]) for r in predicted.collect()}
    half, c = math.log(0.5), math.log(3 / 6)  # c stands twice among the three words rated 8; there are three different words
    assert rows == {1: (3, pytest.approx(half + 2 * math.log(2 / 5))), 2: (8, pytest.approx(half + math.log(2 / 6) + 2 * c)),
                    3: (8, pytest.approx(half + c)), 4: (3, pytest.approx(half))}
    assert ", rating" not in predicted._jdf.queryExecution().executedPlan().toString()


def test_term_frequency_needs_no_shuffle(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a")])
    plan = scoring.term_frequency(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_word_count_keeps_empty_word(spark):
    lines = spark.createDataFrame([("f", 1, ""), ("f", 2, " a"), ("f", 3, "   ")], "path string, line_no long, line string")
    got = {r["word"]: r["n"] for r in counts.word_count(lines).collect()}
    assert got == {"": 2, "a": 1}


def test_casefold_uses_full_lower_case_mapping(spark):
    lines = spark.createDataFrame([("f", 1, "Film film FILM, İx ΟΔΟΣ")], "path string, line_no long, line string")
    got = {r["word"]: r["n"] for r in counts.casefold_word_count(lines).collect()}
    assert got["film"] == 2 and got["film,"] == 1
    assert got["i̇x"] == 1
    assert got["οδος"] == 1


def test_profile_of_empty_and_null_bodies(spark):
    docs = spark.createDataFrame([(1, None, None), (2, None, "   "), (3, None, "a a b")],
                                 "doc_id long, ingested_at timestamp, body string")
    got = {r["doc_id"]: (r["n_terms"], r["n_distinct"], r["max_n"]) for r in counts.document_profile(docs).collect()}
    assert got == {1: (0, 0, 0), 2: (0, 0, 0), 3: (3, 2, 2)}


def test_anomaly_flags(spark):
    docs = _docs(spark, [(1, "plain café bell\x07 both\x07é \u0085x")])
    got = {r["term"]: (r["has_control"], r["has_non_ascii"]) for r in counts.term_anomalies(docs).collect()}
    assert got == {"café": (False, True), "bell\x07": (True, False), "both\x07é": (True, True),
                   "\u0085x": (True, True)}


def test_hapax_carries_its_count(spark):
    docs = _docs(spark, [(1, "a a b"), (2, "b c")])
    got = sorted(tuple(r) for r in counts.hapax_terms(docs).collect())
    assert got == [("a", 1, 2), ("c", 2, 1)]


def test_group_top_terms_pools_documents(spark):
    docs = spark.createDataFrame([(1, 7, "a a"), (2, 7, "b"), (3, 8, "b"), (4, None, "z")],
                                 "doc_id long, movie_id long, body string")
    got = {(r["movie_id"], r["term"]): (r["n"], r["tfidf"]) for r in scoring.group_top_terms(docs, "movie_id").collect()}
    assert got[(7, "a")] == (2, pytest.approx(math.log(2)))
    assert got[(7, "b")][0] == 1 and got[(7, "b")][1] == 0.0
    assert (8, "b") in got and all(m is not None for m, _ in got)


def test_document_vector_norm(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a"), (3, "")])
    got = {r["doc_id"]: (r["n_distinct"], r["norm"]) for r in scoring.document_vector_norms(docs).collect()}
    assert got[3] == (0, 0.0)
    assert got[1][0] == 2
    assert got[1][1] == pytest.approx(math.sqrt(math.log(3 / 2) ** 2 + math.log(3) ** 2))


def test_cooccurrence_pairs_exact_on_small_corpus(spark):
    from wordloom.operators import cooccurrence

    docs = _docs(spark, [(1, "a b c"), (2, "a b"), (3, "b c d"), (4, "d e")])
    got = [tuple(r) for r in cooccurrence.top_pairs(docs, k=3).orderBy("rank").collect()]
    assert got == [(1, "a", "b", 2), (2, "b", "c", 2), (3, "a", "c", 1)]


def test_cooccurrence_broadcast_and_shuffled_joins_agree(spark, monkeypatch):
    from wordloom.operators import cooccurrence

    texts = ["a b c d", "a b", "b c d e", "d e f", "a  b\tc", "x y", "y", "", "b d", "a c e"]
    docs = _docs(spark, list(enumerate(texts, start=1)))
    broadcast = [tuple(r) for r in cooccurrence.top_pairs(docs, k=6).orderBy("rank").collect()]
    monkeypatch.setattr(cooccurrence, "MAX_BROADCAST_TERMS", 0)
    shuffled = [tuple(r) for r in cooccurrence.top_pairs(docs, k=6).orderBy("rank").collect()]
    assert broadcast == shuffled
    assert [r[1:] for r in broadcast] == [("a", "b", 3), ("a", "c", 3), ("b", "c", 3), ("b", "d", 3),
                                          ("c", "d", 2), ("c", "e", 2)]


def test_a_common_terms_rows_are_split_among_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 10 = 0, concat('w', id), 'film') AS body").repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        weights = scoring.document_weights(docs)
        assert len(weights.collect()) == 20_000
        assert "skew=true" in weights._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_pairs_are_counted_alike_with_and_without_a_matrix(monkeypatch):
    import numpy as np
    from wordloom.operators import cooccurrence

    owner, term = np.array([0, 0, 0, 1, 1, 3, 3, 3]), np.array([0, 1, 3, 1, 3, 0, 2, 3])

    def counted():
        found = {}
        for part in cooccurrence._pair_counts(owner, term, 4, 4):
            for a, b, n in zip(*(column.tolist() for column in part)):
                found[a, b] = found.get((a, b), 0) + n
        return found

    expected = {(0, 1): 1, (0, 3): 2, (1, 3): 2, (0, 2): 1, (2, 3): 1}
    assert counted() == expected
    monkeypatch.setattr(cooccurrence, "MATRIX_TERMS", 0)
    monkeypatch.setattr(cooccurrence, "PAIRS_AT_ONCE", 2)
    assert counted() == expected


@pytest.mark.parametrize("common", [1, 3, 100])
def test_only_terms_that_may_lead_leave_their_document(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON_TERMS", common)
    docs = _docs(spark, [(1, "a a b c d"), (2, "a b b c e"), (3, "a c"), (4, ""), (5, None), (6, "b a d d f")])
    order = lambda r: (r["doc_id"], -r["weight"], r["term"])
    best = {}
    for r in sorted(scoring.document_weights(docs).collect(), key=order):
        best.setdefault(r["doc_id"], []).append((r["term"], r["weight"]))
    got = {}
    for r in scoring.top_terms_per_document(docs, k=2).orderBy("doc_id", "rank").collect():
        got.setdefault(r["doc_id"], []).append((r["term"], r["tfidf"]))
    assert got == {doc: terms[:2] for doc, terms in best.items()}
    idf = scoring.inverse_document_frequency(docs)
    assert scoring._leading_terms(docs, idf, 2, "body", "doc_id").count() == {1: 14, 3: 12, 100: 8}[common]


def test_documents_are_sorted_in_parts_of_bounded_size(spark, monkeypatch):
    from wordloom.sources import tables

    monkeypatch.setattr(tables, "SORTED_DOCUMENTS", 10)
    docs = spark.range(400).selectExpr("id AS doc_id", "'a b' AS body").coalesce(8)
    parts = tables.in_small_parts(docs)
    assert parts.rdd.getNumPartitions() == 40 and parts.count() == 400


def test_known_document_frequencies_are_not_counted_again(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a")])
    dfs = spark.createDataFrame([("a", 2), ("b", 1)], "term string, df long")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(scoring.tfidf_top_documents(docs, dfs=dfs)) == rows(scoring.tfidf_top_documents(docs))
