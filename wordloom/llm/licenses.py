"""License scans: an exact set-similarity join between the text blocks of
documents and the notices of known licenses."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import let
from wordloom.session import checkpointed

# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by label, by their telling words. A block of a document's text holds
# one if it has enough of them.
NOTICES = (
    ("apache-2.0", "licensed apache license version 2 0"),
    ("mit", "released mit license"),
    ("mit", "permission hereby granted free charge person obtaining copy software"),
    ("bsd", "redistribution use source binary forms modification permitted"),
    ("gpl", "licensed gnu general public license version"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2.0", "source code form subject terms mozilla public license"),
    ("cc-by-nc", "licensed cc by nc"),
    ("cc-by-sa", "licensed cc by sa"),
    ("cc-by", "licensed creative commons attribution license"),
    ("cc0", "dedicated public domain cc0"),
    ("reserved", "copyright all rights reserved"),
)
CONTAINMENT = 0.8
# A block starts at every 16th word and has 32, whatever lines they stand in;
# so any 17 words in a row lie in one, and a notice takes no more.
BLOCK_STEP = 16

# Words are runs of digits, letters and all non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, in their own case."""
    return F.filter(F.split(text, GAP), lambda w: w != "")


def lowered(words: Column) -> Column:
    """Words with A to Z in lower case."""
    return F.transform(words, lambda w: F.translate(w, _UPPER, _LOWER))


def phrase_places(text: Column, phrases: Iterable[str]) -> Column:
    """For each phrase, where it starts in the text, in words from 0. Only
    texts that a pattern lets through are searched word by word."""
    phrases = [p.split() for p in phrases]
    pattern = "(?i)" + "|".join(GAP.join(p) for p in phrases)

    def starts(words: Column, phrase: list[str]) -> Column:
        indexed = F.transform(words, lambda w, k: F.struct(w.alias("w"), k.alias("k")))
        rest = lambda x: [F.get(words, x["k"] + j) == p for j, p in enumerate(phrase) if j]
        found = F.filter(indexed, lambda x: all_true([x["w"] == phrase[0], *rest(x)]))
        return F.transform(found, lambda x: x["k"].cast("long"))

    none = F.array(*[F.array().cast("array<bigint>") for _ in phrases])
    searched = let(lowered(words_of(text)), lambda words: F.array(*[starts(words, p) for p in phrases]))
    return F.when(text.rlike(pattern), searched).otherwise(none)


def all_true(tests: list[Column]) -> Column:
    """True where all tests are true; null counts as false."""
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return F.coalesce(out, F.lit(False))


def known_words(text: Column, vocabulary: Iterable[str], least: int) -> Column:
    """``n_words`` of the text, and ``blocks``: the distinct words of
    ``vocabulary`` in each block that has ``least`` of them or more."""
    vocabulary = sorted(vocabulary)

    def blocks(marked: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(marked) - 1, F.lit(0)) / BLOCK_STEP).cast("int"))
        return F.transform(numbers, lambda k: F.array_distinct(F.array_compact(F.slice(marked, k * BLOCK_STEP + 1, 2 * BLOCK_STEP))))

    marked = F.transform(words_of(F.translate(text, _UPPER, _LOWER)), lambda w: F.when(w.isin(vocabulary), w))
    return let(marked, lambda m: F.struct(
        F.size(m).cast("long").alias("n_words"),
        F.array_distinct(F.filter(blocks(m), lambda known: F.size(known) >= least)).alias("blocks")))


def notice_matches(blocks: DataFrame, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``row, labels, score`` from ``row, words`` (a block's known words): the
    notices of which a block holds a share of ``containment`` or more, and the
    largest share.

    An exact join on rare words: with the words of both sides in the order of
    their frequency over all blocks, a block that holds enough of a notice has
    one of the notice's first (rarest) words. Pairs that share one are cut by
    the block's length and by the positions of the shared word, then counted.
    """
    sets = [(label, {*notice.split()}) for label, notice in notices]
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    used = {word: n for word, n in counts.collect()}  # a row for each word of the notices at most
    order = sorted(set().union(*[words for _, words in sets]), key=lambda w: (used.get(w, 0), w))
    prefixes = []
    for label, words in sets:
        ranked = [w for w in order if w in words]
        needed = least_shared(len(ranked), containment)
        prefixes += [(w, at, label, ranked, needed) for at, w in enumerate(ranked[:len(ranked) - needed + 1])]
    index = blocks.sparkSession.createDataFrame(
        prefixes, "word string, notice_at int, label string, notice array<string>, needed int")

    first_words = F.array(*[F.lit(w) for w in sorted({p[0] for p in prefixes})])
    ordered = blocks.where(F.arrays_overlap("words", first_words)).select(
        "row", F.array_intersect(F.array(*[F.lit(w) for w in order]), "words").alias("words"))
    shared = ordered.select("row", "words", F.posexplode("words").alias("block_at", "word")).join(F.broadcast(index), "word")
    possible = shared.where(
        (F.size("words") >= F.col("needed"))
        & (F.least(F.size("notice") - F.col("notice_at"), F.size("words") - F.col("block_at")) >= F.col("needed")))
    counted = possible.withColumn("n", F.size(F.array_intersect("words", "notice"))).where("n >= needed")
    return counted.groupBy("row").agg(F.collect_set("label").alias("labels"), F.max(F.col("n") / F.size("notice")).alias("score"))


def least_shared(n_words: int, containment: float) -> int:
    """How many of a notice's words a block needs."""
    return math.ceil(containment * n_words - 1e-9)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices=NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: ``doc_id, n_words, places`` (for each of
    ``PHRASES`` where it starts, in words from 0), ``notice_labels`` and
    ``score`` (the largest share of a notice in one block, 1 for a phrase).

    Whole texts are read once; what they hold of the notices' words is kept in
    the shared checkpoint folder for the join. A null or empty text has no
    words, labels or score; repeated rows and ids each keep their own result;
    other columns of ``docs`` are left out.
    """
    sizes = [(notice, least_shared(len({*notice.split()}), containment)) for _, notice in notices]
    content = F.coalesce(F.col(text), F.lit(""))
    scanned = checkpointed(docs.select(
        F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        phrase_places(content, PHRASES).alias("places"),
        known_words(content, {w for notice, _ in sizes for w in notice.split()}, min(n for _, n in sizes)).alias("known")))
    matches = notice_matches(scanned.select("row", F.explode("known.blocks").alias("words")), notices, containment)
    phrase = F.exists("places", lambda p: F.size(p) > 0)
    return scanned.join(matches, "row", "left").select(
        "doc_id", "known.n_words", "places",
        F.coalesce("labels", F.array().cast("array<string>")).alias("notice_labels"),
        F.when(phrase, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
