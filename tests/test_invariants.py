"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordloom.operators import counts, scoring, tokens
from wordloom.plans import lines, reviews


def test_word_counts_sum_to_token_counts(spark, small_root):
    text = lines.text_lines(spark, small_root)
    total = counts.word_count(text).agg(F.sum("n")).first()[0]
    per_line = tokens.line_token_counts(text).agg(F.sum("n_tokens")).first()[0]
    assert total == per_line == tokens.tokenize(text).count()


def test_every_document_with_terms_has_tf_one(spark, small_root):
    docs = reviews.review_docs(spark, small_root)
    tf = scoring.term_frequency(docs)
    assert tf.where((F.col("tf") <= 0.5) | (F.col("tf") > 1.0)).count() == 0
    with_terms = docs.where(F.size(F.array_remove(F.split(F.translate(F.coalesce("body", F.lit("")), "\t\r\n", "   "),
                                                          " ", -1), "")) > 0).count()
    assert tf.where(F.col("tf") == 1.0).select("doc_id").count() >= with_terms


def test_df_sums_to_tf_rows_and_index_sizes(spark, small_root):
    docs = reviews.review_docs(spark, small_root)
    dfs = scoring.document_frequency(docs)
    assert dfs.agg(F.sum("df")).first()[0] == scoring.term_frequency(docs).count()
    index = scoring.tfidf_top_documents(docs)
    sizes = index.groupBy("term").agg(F.count(F.lit(1)).alias("rows"), F.max("rank").alias("top"))
    bad = sizes.join(dfs, "term").where((F.col("rows") != F.least("df", F.lit(10))) | (F.col("top") != F.col("rows")))
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_root):
    def snapshot():
        rows = reviews.tfidf_top_documents(spark, small_root).collect()
        return sorted((r["term"], r["rank"], r["doc_id"], r["tfidf"]) for r in rows)

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
