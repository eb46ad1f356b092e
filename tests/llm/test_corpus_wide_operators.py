"""Tokenizer alignment, repeated passages and spelling variants against plain
versions of their definitions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.llm import alignment, jobs, repeats, variants

random.seed(5)
TEXTS = [None, "", " ", "Hello  world,\n\nnaïve 北京 <s> <|endoftext|> ok", "hello world hello world", "\t tab\r\n and   gap ", "x" * 5000,
         " " * 3000 + "end", "Ünïcödé ﬁ 🙂🙂 1234567 don't", "hello world hello world"]


def table(spark, texts: list[str | None]):
    rows = [(k, t, "other") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "hello there", "other"), rows[3]], "doc_id long, text string, kept string")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[:k + 1])) for k in range(len(tokens))]
    return list(zip([0, *ends], ends))


def test_alignment_equals_all_overlaps(spark):
    docs = table(spark, TEXTS)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE)]
    first, second = alignment.ByteLevelTokenizer(files[0]), alignment.PieceTokenizer(files[1])
    links, want = Counter(), []
    for row in docs.collect():
        text = row.text or ""
        a = first.exact.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [first.tokens[k] for k in a], [second.tokens[k] for k in b]
        assert b"".join(a_bytes) == (" " + text).encode() or not text
        if b"".join(b_bytes) != b"".join(a_bytes):
            a = b = a_bytes = b_bytes = []
        of_a, of_b = spans(a_bytes), spans(b_bytes)
        linked = [(x, y) for x, (s, e) in zip(a, of_a) for y, (t, f) in zip(b, of_b) if s < f and t < e]
        cuts = sorted({e for _, e in of_a} & {e for _, e in of_b})
        group = lambda ids, places, low, high: ",".join(str(k) for k, (s, e) in zip(ids, places) if low <= s and e <= high)
        groups = ";".join(f"{group(a, of_a, low, high)}|{group(b, of_b, low, high)}" for low, high in zip([0, *cuts], cuts))
        links.update(linked)
        want.append((row.doc_id, len(a), len(b), len(cuts), groups, linked))
    most = {y: max(n for (_, z), n in links.items() if z == y) for _, y in links}
    want = [(*w[:4], len(w[5]), w[4], sum(links[p] for p in w[5]), sum(links[p] == most[p[1]] for p in w[5])) for w in want]
    got = alignment.with_link_counts(alignment.align_tokenizers(docs, byte_level_file=files[0], piece_file=files[1]))
    rows = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "count_sum", "n_best").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert alignment.with_link_counts(alignment.align_tokenizers(docs.limit(0))).collect() == []


def passage(n: int) -> str:
    return " ".join(random.choice(["river", "stone", "éclair", "of", "the", "under", "walks", "blue"]) for _ in range(n))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_of_a_key", [1, 1000])
def test_repeats_equal_brute_force(spark, monkeypatch, keep_first, most_of_a_key):
    monkeypatch.setattr(repeats, "KEY_STRETCHES", most_of_a_key)
    shared, copied = passage(60), passage(90)
    texts = [None, "", "short", passage(80), *[passage(20) + shared + passage(20) for _ in range(4)], copied, copied,
             "ab" * 150, "z" * 199, "y" * 201, shared[:199], passage(30) + shared[40:290], "long " + passage(400) + "ab" * 120]
    docs = spark.createDataFrame([(k, t, b"") for k, t in enumerate(texts)], "doc_id long, text string, kept binary")
    places: dict[bytes, list[tuple[int, int]]] = {}
    data = [(t or "").encode() for t in texts]
    for k, text in enumerate(data):
        for at in range(len(text) - 199):
            places.setdefault(text[at:at + 200], []).append((k, at))
    gone = [bytearray(len(t)) for t in data]
    for found in places.values():
        for k, at in found[1:] if keep_first or len(found) == 1 else found:
            gone[k][at:at + 200] = b"\1" * 200
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, keep_first=keep_first).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(data):
        assert bytes(rows[k].kept) == bytes(c for c, g in zip(text, gone[k]) if not g), k
        assert (rows[k].n_bytes, sum(s.end - s.start for s in rows[k].removed)) == (len(text), sum(gone[k]))
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_repeated_rows_and_null_ids(spark):
    text = passage(70)
    docs = spark.createDataFrame([(1, text), (1, text), (None, passage(70)), (1, "another text")], "doc_id long, text string")
    kept = lambda first: sorted(len(r.kept) for r in repeats.remove_repeats(docs, keep_first=first).collect())
    sizes = sorted(len(r.text.encode()) for r in docs.collect())
    assert kept(True) == sizes and kept(False) == sorted([0, 0, 12, next(len(r.text.encode()) for r in docs.collect() if r.doc_id is None)])


@pytest.mark.parametrize("task_words", [7, 40_000])
def test_variants_equal_brute_force(spark, monkeypatch, task_words):
    monkeypatch.setattr(variants, "BUNDLE_WORDS", task_words)
    stems = ["separate", "seperate", "seperated", "definite", "definate", "aaaaa", "aaaaaa", "aaaaaaa", "façade", "facade", "façades", "w" * 300, "w" * 299]
    words = {w: n for w, n in zip(stems, (90, 20, 5, 50, 25, 40, 10, 5, 8, 8, 3, 6, 3))}
    words |= {"".join(random.choice("abc") for _ in range(random.choice([5, 6]))): random.randint(3, 60) for _ in range(150)}

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        without = lambda w: [w[:k] + w[k + 1:] for k in range(len(w))]
        return a != b and (short in without(long) if len(a) != len(b) else any(map(str.__eq__, without(a), without(b))))

    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {tuple(r) for r in variants.spelling_variants(frame).collect()}
    assert got == {(w, form.get(w), root(w), n, len(around[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_word_counts_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Straße straße STRAßE, naïve!"), (1, "naïve"), (None, "Naïve œuvre"), (3, None), (4, "")], "doc_id long, text string")
    assert {tuple(r) for r in variants.word_counts(docs).collect()} == {("straße", 3), ("naïve", 3)}
    assert variants.spelling_variants(variants.word_counts(docs.limit(0))).collect() == []


def test_queries_on_tables(spark, tiny_root):
    total = spark.read.parquet(f"{tiny_root}/documents.parquet").count()
    aligned = jobs.tokenizer_alignment(spark, tiny_root)
    assert aligned.count() == total and aligned.where("n_links != n_a + n_b - n_groups").isEmpty()
    removed = jobs.repeated_passages(spark, tiny_root)
    assert removed.count() == total and removed.where((F.col("n_removed") > 0) & (F.col("n_removed") < 200)).isEmpty()


def test_labels_are_sent_to_the_texts(spark):
    from wordloom.llm import toxicity

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = spark.range(9).selectExpr("id AS doc_id", "'a' AS text")
        labelled = toxicity.with_labels(texts, spark.range(5).selectExpr("id AS doc_id", "1 AS toxic"))
        assert labelled.count() == 5
        assert "SortMergeJoin" not in labelled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
