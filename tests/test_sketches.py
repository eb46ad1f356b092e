"""One-pass estimates checked against exact results on the sf0.01 tables."""

from __future__ import annotations

import math

from wordloom.operators import counts, scoring, sketches
from wordloom.plans import lines, reviews


def test_vocabulary_size_within_three_percent(spark, small_root):
    docs = reviews.review_docs(spark, small_root)
    est = sketches.vocabulary_size(docs).first()["distinct_terms_est"]
    exact = scoring.document_frequency(docs).count()
    assert abs(est - exact) <= 0.03 * exact


def test_top_words_hold_the_heavy_words(spark, small_root):
    text = lines.text_lines(spark, small_root)
    exact = {r["word"]: r["n"] for r in counts.word_count(text).collect()}
    total = sum(exact.values())
    est = {r["word"]: r["n_est"] for r in sketches.top_words(text).collect()}
    assert len(est) == min(100, len(exact))
    hundredth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for word, n in exact.items():
        if n >= 1.05 * hundredth:
            assert word in est
    for word, n in est.items():
        assert abs(n - exact[word]) <= 0.001 * total


def test_document_frequency_estimates_within_bounds(spark, small_root):
    docs = reviews.review_docs(spark, small_root)
    total = docs.count()
    exact = {r["term"]: r["df"] for r in scoring.document_frequency(docs).collect()}
    est = {r["term"]: r["df_est"] for r in sketches.document_frequency_estimates(docs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - d) <= 0.02 * d + 0.001 * total for t, d in exact.items())


def test_length_quantiles(spark, small_root):
    docs = reviews.review_docs(spark, small_root)
    lengths = sorted(r["n_terms"] for r in counts.document_lengths(docs).collect())
    row = sketches.length_quantiles(docs).first()
    n = len(lengths)

    def lower_quantile(q):
        return lengths[max(0, math.ceil(q * n) - 1)]

    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        allowed = {lower_quantile(q + d / 1000) for d in range(-10, 11)}
        assert row[name] in allowed
    assert row["max_terms"] == lengths[-1]


def test_sampled_idf_is_the_idf_of_a_tenth(spark, small_root):
    docs = reviews.reviews(spark, small_root).select("doc_id", "body")
    total = docs.count()
    sample = docs.sample(withReplacement=False, fraction=sketches.SAMPLE_FRACTION, seed=17)
    kept = sample.count()
    # A Bernoulli tenth: the kept count lies within five standard deviations.
    sd = math.sqrt(total * 0.1 * 0.9)
    assert abs(kept - 0.1 * total) <= 5 * sd
    brute = {r["term"]: -math.log(r["df"] / kept) for r in scoring.document_frequency(sample).collect()}
    est = {r["term"]: r["idf_est"] for r in sketches.sampled_idf(docs).collect()}
    assert est.keys() == brute.keys()
    assert all(math.isclose(est[t], brute[t], abs_tol=1e-12) for t in brute)


def test_sampled_idf_error_follows_the_sampling_error(spark, small_root):
    docs = reviews.reviews(spark, small_root).select("doc_id", "body")
    total = docs.count()
    exact = {r["term"]: r["df"] for r in scoring.document_frequency(docs).collect()}
    est = {r["term"]: r["idf_est"] for r in sketches.sampled_idf(docs).collect()}
    for term, df in exact.items():
        if df >= 0.05 * total:
            assert term in est
            # Standard error of ln(sampled share), plus that of ln(sample size).
            se = math.sqrt(0.9 / (0.1 * df)) + math.sqrt(0.9 / (0.1 * total))
            assert abs(est[term] + math.log(df / total)) <= 5 * se
