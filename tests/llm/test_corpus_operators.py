"""The operators that learn from, or compare, all documents. All texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from wordloom.llm import byte_model, language_model, near_duplicates, spelling_model, toxicity
from wordloom.llm.components import connected_components

random.seed(5)
WORDS = ["".join(random.choice("aeiourstln") for _ in range(random.randint(2, 7))) for _ in range(300)]


def sentence(n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n))


def edited(text: str, n: int) -> str:
    words = text.split()
    for k in random.sample(range(len(words)), n):
        words[k] = "edited" + random.choice(WORDS)
    return " ".join(words)


def test_spelling_model_is_a_distribution():
    model = spelling_model.SpellingModel(*next(spelling_model.trigram_counts([b"hello help", b"", b"hey"])))
    p = 10 ** model.table.reshape(-1, 256).astype(np.float64)
    assert np.allclose(p.sum(1), 1, atol=1e-5)


def counted_grams(texts: list[bytes]) -> dict[int, Counter[bytes]]:
    """How often every string of 1 to 6 bytes occurs, by its last byte."""
    found = {n: Counter() for n in range(1, 7)}
    for text in texts:
        whole = b"\xff" * 5 + text + b"\xff"
        for end in range(6, len(whole) + 1):
            for n in found:
                found[n][whole[end - n:end]] += 1
    return found


def matched(seen: dict[int, Counter[bytes]], context: bytes, byte: int) -> float:
    """Prediction by partial matching of one byte, by its definition."""
    if not context:
        return (seen[1][bytes([byte])] + 1) / (seen[1].total() + 256)
    after = {g[-1]: n for g, n in seen[len(context) + 1].items() if g[:-1] == context}
    if not after:
        return matched(seen, context[1:], byte)
    total = max(sum(after.values()), seen[len(context)][context])
    if byte in after:
        return after[byte] / (total + len(after))
    offered = sum(matched(seen, context[1:], s) for s in after)
    escape = (total - sum(after.values()) + len(after)) / (total + len(after))
    return escape * matched(seen, context[1:], byte) / max(1 - offered, 1e-6)


def test_byte_model_equals_its_definition():
    texts = [b"hello help", b"", b"hey, hello there", b"hello"]
    seen = counted_grams(texts)
    codes = [np.array([int.from_bytes(g) for g in seen[n]], np.int64) for n in seen]
    model = byte_model.ByteModel({n: (c, np.array([*seen[n].values()])) for n, c in zip(seen, codes)})
    for context in (b"hello", b"xhell", b"\xff" * 5, b"zzzzz", b"o hel"):
        p = 10 ** model.log_probabilities((int.from_bytes(context) << 8) | np.arange(256))
        assert p.sum() == pytest.approx(1, abs=1e-5)
        assert p == pytest.approx([matched(seen, context, b) for b in range(256)], rel=1e-4)
    assert byte_model.ByteModel({}).scores([b"", b"a"]) == pytest.approx([-math.log10(256), -2 * math.log10(256)])
    assert model.scores([]) == []


def test_longer_texts_are_scored_in_parts(monkeypatch):
    grams = next(byte_model.gram_counts([b"one text " * 50]))
    model = byte_model.ByteModel({6: grams})
    whole = model.scores([b"one text " * 40, b"", b"one"])
    monkeypatch.setattr(byte_model, "SCORED_BYTES", 7)
    assert model.scores([b"one text " * 40, b"", b"one"]) == pytest.approx(whole)


def test_word_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 20)  # so that most words take the join
    docs = [(k, sentence(20)) for k in range(40)] + [(40, None), (41, ""), (42, "Twice it IS"), (42, "Twice it IS")]
    rows = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    tokens = lambda t: [*(t or "").lower().split(), ""]
    held = lambda k: zlib.crc32(str(k).encode()) % 10 == 0
    seen = Counter(w for k, t in docs if not held(k) for w in tokens(t))
    total = sum(seen.values())
    want = {k: sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens(t)) for k, t in docs}
    assert sorted(r.doc_id for r in rows) == sorted(k for k, _ in docs)
    for r in rows:
        text = dict(docs)[r.doc_id]
        assert r.base_score == pytest.approx(want[r.doc_id]) and r.held_out == held(r.doc_id) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens(text)), sum(seen[w] > 0 for w in tokens(text)))
    trained = counted_grams([(t or "").lower().encode() for k, t in docs if not held(k)])
    model = byte_model.ByteModel({n: (np.array([int.from_bytes(g) for g in c], np.int64), np.array([*c.values()])) for n, c in trained.items()})
    assert {r.doc_id: r.score for r in rows} == pytest.approx({k: model.scores([(t or "").lower().encode()])[0] for k, t in docs})
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_strings_seen_once_in_a_large_corpus_count(spark):
    # Ids 1 to 3 are all learned from; the long text makes the others' strings rarer than one in a million.
    texts = ["ab " * 500_000, "quixotic zephyrs", "quixotic judge"]
    grams = [byte_model.merged(*map(np.concatenate, zip(*byte_model.gram_counts([t.encode() for t in texts]))))] * 6
    model = byte_model.ByteModel({n: byte_model.merged(byte_model.ends(codes, n), counts) for n, (codes, counts) in enumerate(grams, 1)})
    rows = language_model.score_texts(spark.createDataFrame([*enumerate(texts, 1)], "doc_id long, text string")).collect()
    assert not any(r.held_out for r in rows)
    assert {r.doc_id: r.score for r in rows} == pytest.approx(dict(enumerate(model.scores([t.encode() for t in texts]), 1)), rel=1e-4)
    assert all(r.score > -10 for r in rows if r.doc_id > 1)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(1, 21)}, **{k: 100 for k in range(101, 130)}}


def test_groups_equal_brute_force(spark):
    base = [sentence(60) for _ in range(12)]
    texts = [*base, *base[:4], *[edited(base[0], k % 4) for k in range(40)], *[edited(b, 2) for b in base[4:9]], "a b", "A  b", "a b c", "", "", None]
    docs = list(enumerate(texts))
    sets = [near_duplicates.shingles((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k, _ in docs}
    kept = near_duplicates.one_per_group(frame.union(frame.where("doc_id = 5"))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_disguised_words_are_restored():
    codes, counts = next(spelling_model.trigram_counts([b"you idiot and moron, what a stupid idea"] * 20))
    model = spelling_model.SpellingModel(codes, counts)
    for word, plain in {"1d10t": "idiot", "m.o.r.o.n": "moron", "stuuupid": "stupid"}.items():
        assert plain.encode() in toxicity.plain_text(f"so {word} here".encode(), model, {}, {}).split()


def test_words_set_in_single_letters_are_told_apart():
    # Made up for the test.
    codes, counts = next(spelling_model.trigram_counts([b"you are such a moron, what an idiot you are"] * 20))
    model = spelling_model.SpellingModel(codes, counts)
    lexicon = {w: -1.0 for w in "you are such a moron what an idiot".split()}
    plain = lambda text: toxicity.plain_text(text.encode(), model, {}, lexicon).split()
    assert b"moron" in plain("such a m o r o n") and b"idiot" in plain("what an idi07")
    assert b"idiot" in plain("what an 1d10t!")
    long = " ".join("you are such a moron what an idiot you are such a moron".replace(" ", ""))
    assert len(long) > 60 and {b"moron", b"idiot"} <= {*plain(long)}


def test_toxicity_on_held_out_texts(spark):
    insult = lambda k: f"{sentence(15)} {random.choice(['idiot', 'moron'])} {sentence(15)}" if k % 4 == 0 else sentence(30)
    docs = spark.createDataFrame([(k, insult(k)) for k in range(240)] + [(900, "you 1d10t"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    held = range(160, 240)
    assert sum((score[k] >= 0.5) == (k % 4 == 0) for k in held) == len(held)
    assert score[900] >= 0.5 and score[901] == score[902] == 0
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_every_label_is_learned_from(spark, monkeypatch):
    # Made up for the test: only the last hundred of 24,000 short texts hold the insult.
    texts = [f"{WORDS[k % 300]} {WORDS[k // 300]}{' idiot' * (k >= 23_900)}" for k in range(24_000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    seen = []
    fit = toxicity.fitted_by_spark
    monkeypatch.setattr(toxicity, "fitted_by_spark", lambda rows, n: seen.append(rows.count()) or fit(rows, n))
    scored = toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id >= 23900) AS toxic"))
    assert scored.where("(toxicity >= 0.5) = (doc_id >= 23900)").count() == 24_000
    assert seen == [len({*texts})]  # copies count once


def test_spark_fits_the_same_weights(spark):
    texts = [[k % 4, 4 + k % 7] if k % 10 == 0 else [4 + k % 7, 11 + k % 5] for k in range(2000)]
    labels = [int(k % 10 == 0 and k % 100 != 0) for k in range(2000)]
    weights, constant = toxicity.fitted(texts, labels, 16)
    found, start = toxicity.fitted_by_spark(spark.createDataFrame([*zip(labels, texts)], "toxic int, numbers array<int>"), 16)
    chance = lambda w, c: [1 / (1 + math.exp(-c - w[t].sum())) for t in texts]
    assert chance(found, start) == pytest.approx(chance(weights, constant), abs=0.01)


def test_wrong_labels_cost_the_classifier_little():
    texts = [[k % 4, 4 + k % 7] if k % 10 == 0 else [4 + k % 7, 11 + k % 5] for k in range(2000)]
    labels = [int(k % 10 == 0 and k % 100 != 0) for k in range(2000)]  # a tenth of the toxic texts passes for clean
    weights, constant = toxicity.fitted(texts, labels, 16)
    assert all((constant + weights[found].sum() > 0) == (k % 10 == 0) for k, found in enumerate(texts))
