"""Term statistics over the ``review_docs`` table.

Each row of ``review_docs`` is one document: a redelivered or revised record
counts again, even under the same doc_id. Jobs marked "current documents"
first reduce the table to the latest version of each doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numeric import presented
from wordloom.operators import counts, scoring, tokens, versions
from wordloom.session import fresh_path, stored
from wordloom.sources.tables import in_small_parts, read_table, spread

# ---------------------------------------------------------------------------
# DuckDB statements of the same results. ``rid`` numbers the document rows.


def _term_ctes(source: str) -> str:
    """CTEs over the documents of ``source``: tokens, terms, counts, maxed,
    tfs, dfs and idfs, with N the number of rows of ``source``."""
    return f"""
docs AS (SELECT row_number() OVER () AS rid, * FROM {source}),
tokens AS (
  SELECT rid, doc_id, movie_id, rating, ingested_at, body,
         list_filter(string_split(translate(coalesce(body, ''), chr(9) || chr(13) || chr(10), '   '), ' '),
                     lambda x: x <> '') AS tl
  FROM docs),
terms AS (SELECT rid, doc_id, movie_id, rating, unnest(tl) AS term FROM tokens),
counts AS (SELECT rid, doc_id, movie_id, rating, term, count(*) AS n FROM terms GROUP BY ALL),
maxed AS (SELECT *, max(n) OVER (PARTITION BY rid) AS max_n FROM counts),
tfs AS (SELECT term, doc_id, movie_id, CAST(n AS DOUBLE) * 0.5 / max_n + 0.5 AS tf FROM maxed),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
idfs AS (SELECT term, -ln(CAST(df AS DOUBLE) / (SELECT count(*) FROM {source})) AS idf FROM dfs),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id) AS INTEGER) AS rank
  FROM tfs)"""


# The current version of each doc_id: latest arrival, then content fields.
LATEST_CTE = """
latest AS (
  SELECT doc_id, movie_id, rating, posted_at, ingested_at, source_path, body FROM review_docs
  QUALIFY row_number() OVER (
    PARTITION BY doc_id
    ORDER BY ingested_at DESC, body DESC NULLS LAST, rating DESC NULLS LAST,
             movie_id DESC NULLS LAST, posted_at DESC NULLS LAST, source_path DESC NULLS LAST) = 1)"""

ON_REVIEWS = "WITH" + _term_ctes("review_docs")
ON_LATEST = "WITH" + LATEST_CTE + "," + _term_ctes("latest")

DOCUMENT_TERMS_SQL = ON_REVIEWS + "\nSELECT doc_id, term FROM terms"
TERM_COUNTS_SQL = ON_REVIEWS + "\nSELECT doc_id, term, n FROM counts"
DISTINCT_TERMS_SQL = ON_REVIEWS + "\nSELECT doc_id, term FROM counts"
DOCUMENT_FREQUENCY_SQL = ON_REVIEWS + "\nSELECT term, df FROM dfs"
INVERSE_DOCUMENT_FREQUENCY_SQL = ON_REVIEWS + "\nSELECT term, round(idf + 0.0, 6) AS idf FROM idfs"
MAX_TERM_COUNT_SQL = ON_REVIEWS + "\nSELECT doc_id, term, n, max_n FROM maxed"
TERM_FREQUENCY_SQL = ON_REVIEWS + "\nSELECT term, doc_id, tf FROM tfs"
TOP_DOCUMENTS_PER_TERM_SQL = ON_REVIEWS + "\nSELECT term, doc_id, tf, rank FROM ranked WHERE rank <= 10"
TFIDF_JOIN_SQL = ON_REVIEWS + """
SELECT term, doc_id, round(tf * coalesce(idf, 0.0) + 0.0, 6) AS tfidf FROM tfs LEFT JOIN idfs USING (term)"""
TFIDF_TOP_DOCUMENTS_SQL = ON_REVIEWS + """
SELECT term, doc_id, round(tf * coalesce(idf, 0.0) + 0.0, 6) AS tfidf, rank
FROM ranked LEFT JOIN idfs USING (term) WHERE rank <= 10"""
DOCUMENT_PROFILE_SQL = ON_REVIEWS + """
SELECT d.doc_id, d.ingested_at, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_terms,
       count(c.term) AS n_distinct, CAST(coalesce(max(c.n), 0) AS BIGINT) AS max_n
FROM docs d LEFT JOIN counts c USING (rid) GROUP BY d.rid, d.doc_id, d.ingested_at"""
CORPUS_SUMMARY_SQL = ON_REVIEWS + """,
lengths AS (SELECT doc_id, CAST(len(tl) AS BIGINT) AS n_terms FROM tokens)
SELECT count(*) AS documents, count(DISTINCT doc_id) AS distinct_doc_ids,
       count(*) FILTER (WHERE n_terms = 0) AS empty_documents,
       CAST(sum(n_terms) AS BIGINT) AS term_occurrences,
       (SELECT count(DISTINCT term) FROM terms) AS distinct_terms,
       max(n_terms) AS max_document_terms,
       CAST(sum(n_terms) AS DOUBLE) / count(*) AS mean_document_terms
FROM lengths"""
DOCUMENT_FREQUENCY_HISTOGRAM_SQL = ON_REVIEWS + "\nSELECT df, count(*) AS terms FROM dfs GROUP BY df"
HAPAX_TERMS_SQL = ON_REVIEWS + """
SELECT term, max(doc_id) AS doc_id, max(n) AS n FROM counts GROUP BY term HAVING count(*) = 1"""
STOPWORD_CANDIDATES_SQL = ON_REVIEWS + """
SELECT term, df, CAST(df AS DOUBLE) / (SELECT count(*) FROM review_docs) AS share, round(idf + 0.0, 6) AS idf
FROM dfs JOIN idfs USING (term)
WHERE CAST(df AS DOUBLE) / (SELECT count(*) FROM review_docs) >= 0.5"""
TERM_ANOMALY_REPORT_SQL = ON_REVIEWS + r"""
SELECT term, df, regexp_matches(term, '[\x00-\x1F\x7F-\x9F]') AS has_control,
       regexp_matches(term, '[^\x00-\x7F]') AS has_non_ascii
FROM dfs WHERE regexp_matches(term, '[^!-~]')"""
LATEST_REVIEW_VERSIONS_SQL = "WITH" + LATEST_CTE + """
SELECT doc_id, movie_id, rating, posted_at, ingested_at, source_path, body FROM latest"""
TOP_TERMS_PER_DOCUMENT_SQL = ON_LATEST + """,
weights AS (SELECT doc_id, term, tf * idf AS w FROM tfs JOIN idfs USING (term))
SELECT doc_id, rank, term, round(w + 0.0, 6) AS tfidf FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY w DESC, term) AS INTEGER) AS rank
  FROM weights) WHERE rank <= 10"""
DOCUMENT_VECTOR_NORMS_SQL = ON_LATEST + """,
weights AS (SELECT doc_id, term, tf * idf AS w FROM tfs JOIN idfs USING (term))
SELECT d.doc_id, count(w.term) AS n_distinct, round(coalesce(sqrt(sum(w.w * w.w)), 0.0) + 0.0, 6) AS norm
FROM docs d LEFT JOIN weights w USING (doc_id) GROUP BY d.doc_id"""
MOVIE_TOP_TERMS_SQL = ON_LATEST + """,
mcounts AS (SELECT movie_id, term, count(*) AS n FROM terms WHERE movie_id IS NOT NULL GROUP BY ALL),
mmax AS (SELECT movie_id, max(n) AS max_n FROM mcounts GROUP BY movie_id),
mdf AS (SELECT term, count(*) AS df FROM mcounts GROUP BY term),
scored AS (
  SELECT movie_id, term, n,
         (CAST(n AS DOUBLE) * 0.5 / max_n + 0.5)
         * -ln(CAST(df AS DOUBLE) / (SELECT count(DISTINCT movie_id) FROM latest)) AS tfidf
  FROM mcounts JOIN mmax USING (movie_id) JOIN mdf USING (term))
SELECT movie_id, rank, term, round(tfidf + 0.0, 6) AS tfidf, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 10"""
RATING_TERM_COUNTS_SQL = ON_LATEST + """
SELECT rating, term, count(*) AS docs, CAST(sum(n) AS BIGINT) AS occurrences
FROM counts WHERE rating IS NOT NULL GROUP BY rating, term"""
EXACT_DUPLICATE_TEXTS_SQL = ON_LATEST + """
SELECT list_sort(list(DISTINCT doc_id)) AS doc_ids, count(DISTINCT doc_id) AS n_docs,
       CAST(length(body) AS BIGINT) AS n_chars
FROM tokens WHERE len(tl) > 0 GROUP BY body HAVING count(DISTINCT doc_id) >= 2"""


# ---------------------------------------------------------------------------
# Inputs


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """All review records, each row one document."""
    return read_table(spark, root, "review_docs")


def review_docs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``doc_id, body`` and ``columns`` of every review record, spread over
    the cluster's cores when the input is under-split."""
    return spread(reviews(spark, root).select("doc_id", "body", *columns), ("doc_id",))


def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each doc_id, all seven review columns."""
    return versions.latest_versions(reviews(spark, root))


def _total(spark: SparkSession, root: str):
    return scoring.document_total(reviews(spark, root))


# ---------------------------------------------------------------------------
# Jobs over every review row


def document_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every term occurrence of every document: doc_id, term."""
    return tokens.document_terms(review_docs(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each term's count within each document: doc_id, term, n."""
    return tokens.term_counts(review_docs(spark, root))


def distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each term once per document: doc_id, term."""
    return tokens.distinct_terms(review_docs(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents containing each term: term, df."""
    return scoring.document_frequency(review_docs(spark, root))


def inverse_document_frequency(spark: SparkSession, root: str, total_documents: int | None = None) -> DataFrame:
    """term, idf = -ln(df / N); N defaults to the number of review rows."""
    docs = review_docs(spark, root)
    total = _total(spark, root) if total_documents is None else scoring.document_total(docs, total_documents)
    dfs = scoring.document_frequency(docs)
    return dfs.select("term", presented(scoring.idf_of("df", total)).alias("idf"))


def max_term_count(spark: SparkSession, root: str) -> DataFrame:
    """Term counts with the document's largest count: doc_id, term, n, max_n."""
    return tokens.max_term_count(review_docs(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Augmented term frequency: term, doc_id, tf."""
    return scoring.term_frequency(review_docs(spark, root))


def top_documents_per_term(spark: SparkSession, root: str, k: int = scoring.DEFAULT_TOP_K) -> DataFrame:
    """Each term's k highest-TF documents: term, doc_id, tf, rank."""
    docs = in_small_parts(reviews(spark, root).select("doc_id", "body"))
    return scoring.top_documents_per_term(scoring.term_frequency(docs), k)


def _idf_table(spark: SparkSession, root: str, docs: DataFrame, total_documents: int | None = None) -> DataFrame:
    total = _total(spark, root) if total_documents is None else scoring.document_total(docs, total_documents)
    return scoring.document_frequency(docs).select("term", scoring.idf_of("df", total).alias("idf"))


def tfidf_join(spark: SparkSession, root: str) -> DataFrame:
    """Every TF row times its term's IDF: term, doc_id, tfidf."""
    docs = review_docs(spark, root)
    joined = scoring.tfidf_join(scoring.term_frequency(docs), stored(_idf_table(spark, root, docs), "idf"), idf_unique=True)
    return joined.select("term", "doc_id", presented("tfidf").alias("tfidf"))


def tfidf_index(spark: SparkSession, root: str, k: int = scoring.DEFAULT_TOP_K,
                total_documents: int | None = None) -> DataFrame:
    """The per-term index at full precision: term, doc_id, tfidf, rank."""
    docs = in_small_parts(reviews(spark, root).select("doc_id", "body"))
    top = scoring.top_documents_per_term(scoring.term_frequency(docs), k)
    scored = scoring.tfidf_join(top, _idf_table(spark, root, docs, total_documents), idf_unique=True)
    return scored.select("term", "doc_id", "tfidf", "rank")


def tfidf_top_documents(spark: SparkSession, root: str, k: int = scoring.DEFAULT_TOP_K,
                        total_documents: int | None = None) -> DataFrame:
    """Flagship: each term's k highest-TF documents with TF-IDF scores."""
    index = tfidf_index(spark, root, k, total_documents)
    return index.select("term", "doc_id", presented("tfidf").alias("tfidf"), "rank")


def document_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per document row: doc_id, ingested_at, n_terms, n_distinct, max_n."""
    return counts.document_profile(review_docs(spark, root, "ingested_at"))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row size profile of the corpus."""
    return counts.corpus_summary(review_docs(spark, root))


def document_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many terms have each document frequency: df, terms."""
    return counts.document_frequency_histogram(scoring.document_frequency(review_docs(spark, root)))


def hapax_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms found in exactly one document: term, doc_id, n."""
    return counts.hapax_terms(review_docs(spark, root))


def stopword_candidates(spark: SparkSession, root: str, share_min: float = 0.5) -> DataFrame:
    """Terms in at least half of the documents: term, df, share, idf."""
    docs = review_docs(spark, root)
    total = _total(spark, root)
    share = F.col("df") / total
    dfs = scoring.document_frequency(docs)
    return dfs.where(share >= F.lit(share_min)).select(
        "term", "df", share.alias("share"), presented(scoring.idf_of("df", total)).alias("idf"))


def term_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Terms with control or non-ASCII characters and their df."""
    return counts.term_anomalies(review_docs(spark, root))


# ---------------------------------------------------------------------------
# Jobs over the current documents


def latest_review_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per doc_id, all seven review columns, written as
    a table keyed by doc_id and read back."""
    path = fresh_path(spark, "latest-reviews")
    versions.write_keyed(current_reviews(spark, root), path)
    return spark.read.parquet(path).select(*versions.REVIEW_COLUMNS)


def top_terms_per_document(spark: SparkSession, root: str, k: int = scoring.DEFAULT_TOP_K) -> DataFrame:
    """Each current document's k best terms by TF-IDF: doc_id, rank, term, tfidf."""
    top = scoring.top_terms_per_document(stored(current_reviews(spark, root).select("doc_id", "body"), "current-texts"), k)
    return top.select("doc_id", "rank", "term", presented("tfidf").alias("tfidf"))


def document_vector_norms(spark: SparkSession, root: str) -> DataFrame:
    """Length of each current document's TF-IDF vector: doc_id, n_distinct, norm."""
    norms = scoring.document_vector_norms(current_reviews(spark, root))
    return norms.select("doc_id", "n_distinct", presented("norm").alias("norm"))


def movie_top_terms(spark: SparkSession, root: str, k: int = scoring.DEFAULT_TOP_K) -> DataFrame:
    """Distinctive terms of each film, its reviews pooled as one document."""
    top = scoring.group_top_terms(current_reviews(spark, root), "movie_id", k)
    return top.select("movie_id", "rank", "term", presented("tfidf").alias("tfidf"), "n")


def rating_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rating and term: documents and occurrences, current documents."""
    return counts.rating_term_counts(current_reviews(spark, root))


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Bodies shared byte for byte by several current documents."""
    from wordloom.operators.similarity import exact_duplicates

    return exact_duplicates(current_reviews(spark, root))
