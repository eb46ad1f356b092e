"""The text operators applied to a folder of tables.

Each job takes the session and the folder, reads the tables it needs as
``<table>.parquet`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    alignment,
    credentials,
    decontamination,
    language_model,
    licenses,
    personal_data,
    pieces,
    quality,
    toxicity,
    urls,
    variants,
)
from wordloom.llm.near_duplicates import near_duplicate_groups
from wordloom.llm.repeats import remove_repeats
from wordloom.llm.texts import of_kinds, spans_text
from wordloom.session import stored
from wordloom.sources.tables import read_table


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def _count(spans: str, kind: str) -> Column:
    return F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}")


def secret_scans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those that stand
    alone, and all spans with the linked parts of credentials."""
    found = credentials.find_secrets(_texts(spark, root))
    return found.select(
        "doc_id", *[_count("secrets", kind) for kind in credentials.STANDALONE],
        F.sha2(spans_text(of_kinds("secrets", *credentials.STANDALONE)), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    judged = quality.judge_quality(_texts(spark, root))
    return judged.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", (F.size("quality.base_rules") > 0).alias("base_failed"), "quality.kept",
        F.concat("quality.base_rules", "quality.rules").alias("broken_rules"))


# A document is contaminated if a twentieth of its words or more are benchmark text.
CONTAMINATED_SHARE = 20


def contaminated(found: str = "found") -> Column:
    """Whether benchmark text makes up enough of a document to remove it."""
    n_hit = hit_words(found)
    return (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col(f"{found}.n_words"))


def hit_words(found: str = "found") -> Column:
    """How many words of a document lie in benchmark text."""
    return F.aggregate(f"{found}.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = decontamination.find_benchmark_text(_texts(spark, root), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def url_filters(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, with the rule or terms behind it."""
    judged = urls.judge_urls(read_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "url_verdict.host", "url_verdict.path", "url_verdict.rule",
                         "url_verdict.verdict", "url_verdict.terms")


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the main
    kinds, and all spans."""
    main = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_texts(spark, root))
    return found.select(
        "doc_id", *[_count("personal_data", kind) for kind in main],
        F.sha2(spans_text(of_kinds("personal_data", *main)), 256).alias("base_sha256"),
        spans_text(F.col("personal_data")).alias("spans"))


def license_scans(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(_texts(spark, root))
    starts = F.flatten("places")
    labels = F.array_compact(F.array(*[
        F.when(F.size(F.col("places")[k]) > 0, label) for k, label in enumerate(licenses.PHRASES.values())]))
    joined = lambda names: F.array_join(F.sort_array(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, "notice_labels")).alias("labels"), "score")


def language_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under models of nine tenths of the corpus."""
    return language_model.score_texts(_texts(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    held_out = language_model.held_out("doc_id", 5)
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = toxicity.score_toxicity(_texts(spark, root), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def sentencepiece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The number and the ids of the pieces of every document, and whether they
    decode to its text unchanged (a null text has null pieces)."""
    decoded = pieces.decode_texts(pieces.encode_texts(_texts(spark, root)), output="decoded")
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("unchanged"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a
    digest of the groups and how usual its links are in the whole table."""
    aligned = alignment.align_tokenizers(_texts(spark, root))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also occurs elsewhere in the table, and a
    digest of the rest."""
    found = remove_repeats(_texts(spark, root), keep_first=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


# One in so many of a document's distinct words loses a letter before variants are searched.
LETTER_DROPPED = 97


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with the more frequent word that each is a
    variant of. Some words get a typing error first, to be found again."""
    words = variants.word_counts(_texts(spark, root), drop_letter_every=LETTER_DROPPED)
    return variants.spelling_variants(stored(words, "words"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, and the one that is kept."""
    groups = near_duplicate_groups(_texts(spark, root))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
