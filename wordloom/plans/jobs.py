"""The batch jobs end to end, from input folders to tab-separated output.

* Word count: a folder of text files to ``word<TAB>n`` in sorted part files.
* Term frequency: documents to ``term<TAB>doc_id<TAB>tf`` lines.
* Inverse document frequency: documents and ``N`` to ``term<TAB>idf`` in
  three part files, each sorted by term.
* TF-IDF join: stored TF and IDF folders to each term's ten highest-TF
  documents as ``term<TAB>doc_id<TAB>tfidf``.
* Corpus to TF-IDF: raw ``id<TAB>text`` records through intake and the three
  scoring stages, each written as its own folder.

Every job takes its input and output locations as arguments and replaces an
existing output folder as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numeric import presented
from wordloom.operators import counts, scoring
from wordloom.plans import corpus, reviews
from wordloom.plans.reviews import _term_ctes
from wordloom.session import fresh_path, stored
from wordloom.sources import text_files
from wordloom.sources.tables import spread

DEFAULT_PARTS = 3

# ---------------------------------------------------------------------------
# Jobs


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str, num_parts: int = DEFAULT_PARTS) -> None:
    """Count every token of the files under ``input_dir`` (side files
    skipped) and write ``word<TAB>n`` as ``num_parts`` sorted part files."""
    lines = text_files.read_text_lines(spark, input_dir)
    text_files.write_sorted_parts(counts.word_count(lines), output_dir, "word", num_parts, mode="overwrite")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word, n`` back from a word-count output folder."""
    return text_files.read_keyed_scores(spark, path, "word", "n", "long")


def documents_at(spark: SparkSession, input_path: str, input_format: str = "parquet",
                 text_col: str = "body") -> DataFrame:
    """``doc_id, body`` from a parquet table or a strict ``id<TAB>text`` folder."""
    if input_format == "parquet":
        docs = spark.read.parquet(input_path).select("doc_id", F.col(text_col).alias("body"))
    elif input_format == "corpus":
        docs = text_files.read_documents(spark, input_path).select("doc_id", F.col("text").alias("body"))
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    return spread(docs, ("doc_id",))


def write_term_frequency(docs: DataFrame, output_path: str) -> None:
    """Write ``term<TAB>doc_id<TAB>tf`` for every document row and term."""
    text_files.write_tsv(scoring.term_frequency(docs), output_path, mode="overwrite")


def write_inverse_document_frequency(docs: DataFrame, output_path: str, total_documents: int | None = None,
                                     num_parts: int = DEFAULT_PARTS) -> None:
    """Write ``term<TAB>idf`` into ``num_parts`` files sorted by term."""
    idf = scoring.inverse_document_frequency(docs, total_documents)
    text_files.write_sorted_parts(idf, output_path, "term", num_parts, mode="overwrite")


def term_frequency_job(spark: SparkSession, input_path: str, output_path: str,
                       input_format: str = "parquet") -> None:
    """The TF job: documents at ``input_path`` to TF lines at ``output_path``."""
    write_term_frequency(documents_at(spark, input_path, input_format), output_path)


def inverse_document_frequency_job(spark: SparkSession, input_path: str, output_path: str,
                                   total_documents: int | None = None, input_format: str = "parquet",
                                   num_parts: int = DEFAULT_PARTS) -> None:
    """The IDF job. ``total_documents`` is ``N``; it defaults to the number of
    input documents, and a value <= 0 is refused before anything runs."""
    if total_documents is not None and int(total_documents) <= 0:
        raise ValueError(f"the number of documents must be positive, got {total_documents}")
    docs = documents_at(spark, input_path, input_format)
    write_inverse_document_frequency(docs, output_path, total_documents, num_parts)


def tfidf_join_job(spark: SparkSession, tf_path: str, idf_path: str, output_path: str,
                   k: int = scoring.DEFAULT_TOP_K) -> DataFrame:
    """Join stored TF and IDF folders: each term's ``k`` highest-TF documents
    times the term's IDF, written as ``term<TAB>doc_id<TAB>tfidf``.

    Returns the written rows with their ``rank``. They are worked out once and
    kept in the work folder.
    """
    tf = text_files.read_tf_scores(spark, tf_path)
    idf = text_files.read_idf_scores(spark, idf_path)
    top = scoring.top_documents_per_term(tf, k)
    ranked = stored(scoring.tfidf_join(top, idf).select("term", "doc_id", "tfidf", "rank"), "ranked")
    text_files.write_tsv(ranked.select("term", "doc_id", "tfidf"), output_path, mode="overwrite")
    return ranked


def corpus_to_tfidf(lines: DataFrame, out_root: str, k: int = scoring.DEFAULT_TOP_K,
                    num_parts: int = DEFAULT_PARTS) -> DataFrame:
    """The whole run from raw corpus records (``path, line_no, record``).

    Stages, in order, each written under ``out_root``: ``intake`` (accepted
    and quarantined records), ``tf``, ``idf`` (``num_parts`` sorted parts,
    ``N`` = accepted records) and ``tfidf``. Returns the final rows with rank.
    """
    spark = lines.sparkSession
    report = corpus.run_intake(lines, os.path.join(out_root, "intake"))
    docs = spread(corpus.accepted_documents(spark, report).select("doc_id", F.col("text").alias("body")), ("doc_id",))
    tf_path, idf_path = os.path.join(out_root, "tf"), os.path.join(out_root, "idf")
    write_term_frequency(docs, tf_path)
    write_inverse_document_frequency(docs, idf_path, None, num_parts)
    return tfidf_join_job(spark, tf_path, idf_path, os.path.join(out_root, "tfidf"), k)


def corpus_files_to_tfidf_job(spark: SparkSession, corpus_dir: str, out_root: str,
                              k: int = scoring.DEFAULT_TOP_K) -> DataFrame:
    """``corpus_to_tfidf`` over a folder of ``id<TAB>text`` files."""
    lines = text_files.read_lines(spark, corpus_dir).withColumnRenamed("line", "record")
    return corpus_to_tfidf(lines, out_root, k)


# ---------------------------------------------------------------------------
# The jobs over the review tables, returning what they wrote

TERM_FREQUENCY_JOB_SQL = reviews.TERM_FREQUENCY_SQL
INVERSE_DOCUMENT_FREQUENCY_JOB_SQL = reviews.INVERSE_DOCUMENT_FREQUENCY_SQL
WRITE_TSV_SQL = reviews.ON_REVIEWS + "\nSELECT concat_ws(chr(9), term, df) AS line FROM dfs"
WRITE_SORTED_PARTS_SQL = WRITE_TSV_SQL
CORPUS_FILES_TO_TFIDF_SQL = corpus.ON_CORPUS + """,
accepted AS (
  SELECT doc_id, CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS INTEGER) AS rating,
         CAST(NULL AS TIMESTAMP) AS ingested_at, text AS body
  FROM classified WHERE reason IS NULL),""" + _term_ctes("accepted") + """
SELECT term, doc_id, round(tf * coalesce(idf, 0.0) + 0.0, 6) AS tfidf, rank
FROM ranked LEFT JOIN idfs USING (term) WHERE rank <= 10"""


def _reviews_path(root: str) -> str:
    return os.path.join(root, "review_docs.parquet")


def term_frequency_job_result(spark: SparkSession, root: str) -> DataFrame:
    """Run the TF job on review_docs; return the written lines parsed back."""
    out = fresh_path(spark, "tf")
    term_frequency_job(spark, _reviews_path(root), out)
    return text_files.read_tf_scores(spark, out)


def inverse_document_frequency_job_result(spark: SparkSession, root: str,
                                          total_documents: int | None = None) -> DataFrame:
    """Run the IDF job on review_docs; return the written lines parsed back."""
    out = fresh_path(spark, "idf")
    inverse_document_frequency_job(spark, _reviews_path(root), out, total_documents)
    idf = text_files.read_idf_scores(spark, out)
    return idf.select("term", presented("idf").alias("idf"))


def write_tsv_result(spark: SparkSession, root: str) -> DataFrame:
    """Write review_docs' document frequencies as TSV; return the lines."""
    out = fresh_path(spark, "df-tsv")
    text_files.write_tsv(scoring.document_frequency(reviews.review_docs(spark, root)), out)
    return text_files.read_text_lines(spark, out)


def write_sorted_parts_result(spark: SparkSession, root: str) -> DataFrame:
    """Write review_docs' document frequencies as 3 sorted parts; return the lines."""
    out = fresh_path(spark, "df-parts")
    text_files.write_sorted_parts(scoring.document_frequency(reviews.review_docs(spark, root)), out, "term")
    return text_files.read_text_lines(spark, out)


def corpus_files_to_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus run over corpus_lines; returns term, doc_id, tfidf, rank."""
    ranked = corpus_to_tfidf(corpus.corpus_records(spark, root), fresh_path(spark, "corpus-run"))
    return ranked.select("term", "doc_id", presented("tfidf").alias("tfidf"), "rank")
