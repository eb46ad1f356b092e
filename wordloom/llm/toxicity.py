"""Toxicity scores: disguised spellings are restored as a noisy channel would
have garbled them, then the restored words are judged by what labelled texts teach."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from wordloom.llm.spelling_model import SpellingModel, byte_trigrams, spelling_model
from wordloom.session import checkpointed, stored

# What a character may stand for in place of a letter.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
# log10 costs of the channel: to swap a letter for a sign, to repeat one, to put a gap between two.
SWAPPED, REPEATED, SPACED = -0.3, -0.3, -0.1
GAPS = " .-_*"

# Bytes by what they are: letters (all beyond ASCII count as such), signs that
# may stand for one, and gaps.
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SIGN = np.isin(_BYTES, [ord(c) for c in LEET])
_GAP = np.isin(_BYTES, [ord(c) for c in GAPS])
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if _LETTER[c] else 32 for c in range(256))

# Disguised words: letters and signs in one word, a letter three times or more
# in a row, or single letters set apart. The first two are runs that hold a mark.
LEET_WORD = re.compile(r"[\w@$!+|]+"), re.compile(r"[0-9@$!+|][^\W\d_]|[^\W\d_][0-9@$!+|]")
LONG_WORD = re.compile(r"[^\W\d_]+"), re.compile(r"([a-z])\1\1")
SPACED_WORD = re.compile(r"(?<!\w)[a-z](?:[ .\-_*][a-z]){2,}(?!\w)")
LONG_RUN = re.compile(r"(.)\1{3,}", re.S)

# Words that single letters may add up to: the most common ones of the labelled
# texts. Any other word costs as much as a rare one, and more with each letter.
LEXICON_WORDS, LONGEST_WORD, OTHER_LETTER = 100_000, 30, -1.0

# Up to so many texts, one process fits the weights faster than Spark does.
FITTED_AT_ONCE = 20_000
# Up to so many labels are sent to the texts, so that no text is moved for them.
LABELS_SENT = 5_000_000
# How words are cut to catch the other forms of a stem.
PREFIX_BYTES = (4, 5, 6)
# How strongly weights are drawn to zero, and how often they are improved.
SHRINKAGE, STEPS = 0.05, 600


def restored(word: str, model: SpellingModel) -> str:
    """The likeliest plain spelling of a disguised word.

    A Viterbi search over the lattice of what each character may stand for:
    itself, a letter it imitates, or nothing (a repetition or a gap). Paths
    that end in the same two bytes compete; the spelling model rates them.
    """
    table = model.table
    # By state: the cost, the last letter, and all letters as a chain from the last to the first.
    paths: dict[int, tuple[float, str, tuple | None]] = {0xFF20: (0.0, "", None)}
    for char in word:
        options = [(letter, SWAPPED) for letter in LEET.get(char, "")]
        if char in GAPS:
            options.append(("", SPACED))
        elif char.isalpha() or not options:
            options.append((char, 0.0))
        best: dict[int, tuple[float, str, tuple | None]] = {}
        for state, (cost, last, chain) in paths.items():
            for letter, channel in [*options, ("", REPEATED)] if char == last and char.isalpha() else options:
                total, after = cost + channel, state
                for byte in letter.encode():
                    total += float(table[after << 8 | byte])
                    after = (after & 255) << 8 | byte
                if after not in best or (total, letter) > best[after][:2]:
                    best[after] = (total, letter or last, (letter, chain) if letter else chain)
        paths = best
    chain = max(((cost + float(table[state << 8 | 32]), state, chain) for state, (cost, _, chain) in paths.items()),
                key=lambda p: p[:2])[2]
    letters = []
    while chain:
        letter, chain = chain
        letters.append(letter)
    return "".join(reversed(letters))


def split_words(letters: str, lexicon: dict[str, float]) -> str:
    """The likeliest words that a run of letters adds up to, between spaces:
    each gap between two letters may have been a word break or not.
    ``lexicon`` has the log10 share of each known word."""
    other = min(lexicon.values(), default=0.0) - 1
    best = [(0.0, 0)]  # for each end: the cost, and where the last word starts
    for end in range(1, len(letters) + 1):
        starts = range(max(0, end - LONGEST_WORD), end)
        best.append(max((best[k][0] + lexicon.get(letters[k:end], other + OTHER_LETTER * (end - k)), k) for k in starts))
    words, end = [], len(letters)
    while end:
        start = best[end][1]
        words.append(letters[start:end])
        end = start
    return " ".join(reversed(words))


def disguised_words(text: bytes) -> list[str]:
    """The disguised words of a lower-cased text. Byte masks find where one may
    stand; only there are the patterns tried."""
    a = np.frombuffer(text, np.uint8)
    letter, same = _LETTER[a], a[1:] == a[:-1]
    sign = _SIGN[a]
    hits = np.flatnonzero((sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])), np.flatnonzero(same[1:] & same[:-1] & letter[2:])
    spaces = np.flatnonzero((a == 32) | (a == 10) | (a == 9) | (a == 13))
    words = []
    for (run, mark), at in zip((LEET_WORD, LONG_WORD), hits):
        for k in np.unique(np.searchsorted(spaces, at)).tolist():  # tokens that hold a hit
            token = text[spaces[k - 1] + 1 if k else 0:spaces[k] if k < len(spaces) else None]
            for word in run.findall(token.decode("utf-8", "replace")):
                if mark.search(word):  # a sign at either end may also be punctuation
                    words += {word, word.strip("@$!+|")}
    gap = _GAP[a]
    if len(a) > 4 and (letter[:-4] & gap[1:-3] & letter[2:-2] & gap[3:-1] & letter[4:]).any():
        words += [m[0] for m in SPACED_WORD.finditer(text.decode("utf-8", "replace"))]
    return words


def plain_text(text: bytes, model: SpellingModel, memo: dict[str, str], lexicon: dict[str, float]) -> bytes:
    """The lower-cased words of a text between single spaces, followed by its
    disguised words as restored. Single letters give the words of ``lexicon``
    that they add up to, and all of them as one word. ``memo`` keeps what has
    been restored before."""
    words = text.translate(_NORMAL).split()
    for word in disguised_words(text.lower()):
        word = LONG_RUN.sub(r"\1\1\1", word)
        if word not in memo:
            plain = restored(word, model)
            memo[word] = f"{plain} {split_words(plain, lexicon)}" if SPACED_WORD.fullmatch(word) else plain
        words += memo[word].encode().split()
    return b" ".join([b"", *words, b""])


def features(words: Iterable[bytes]) -> set[bytes]:
    """Words as they stand between spaces, and their beginnings after one."""
    words = set(words)
    return {b" %b " % w for w in words} | {b" " + w[:n] for w in words for n in PREFIX_BYTES if len(w) >= n}


def shape(words: list[bytes], seed: int) -> int:
    """A number that near copies of a text mostly share: the least hash of its word triples."""
    return min((zlib.crc32(b" ".join(words[k:k + 3]), seed) for k in range(max(1, len(words) - 2))), default=0)


def telling(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The ``feature, toxic, clean`` rows whose texts are toxic more often, or
    less, than chance allows among so many features (a likelihood-ratio test)."""
    a, b, share = F.col("toxic"), F.col("clean"), toxic / (toxic + clean)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)))
    return counts.where(ratio >= 2 * math.log(max(counts.count(), 2)))


def fitted(held: list[list[int]], toxic: list[int], n_features: int) -> tuple[np.ndarray, float]:
    """The weights and the constant of a logistic regression on texts given by
    the numbers of their features: gradient steps with momentum, each weight's
    as long as is safe for it. Toxic texts are few, so they weigh more: as much
    as the clean ones in all."""
    held = [[*numbers, n_features] for numbers in held]  # the last weight is the constant
    sizes = np.array([*map(len, held)])
    numbers, owner, y = np.concatenate(held).astype(int), np.repeat(np.arange(len(held)), sizes), np.array(toxic)
    share = np.where(y, len(y) / y.sum() - 1, 1.0)
    shrink = np.append(np.full(n_features, SHRINKAGE), 1e-3)
    steps = 1 / (np.bincount(numbers, (share * sizes)[owner] / 4, n_features + 1) + shrink)
    w = ahead = np.zeros(n_features + 1)
    for k in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, ahead[numbers], len(held)), -50, 50)))
        before, w = w, ahead - steps * (np.bincount(numbers, (share * (p - y))[owner], n_features + 1) + shrink * ahead)
        ahead = w + k / (k + 3) * (w - before)
    return w[:-1], float(w[-1])


def fitted_by_spark(rows: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """The same regression as ``fitted`` on ``toxic, numbers`` rows, however many there are."""
    vector = F.udf(lambda numbers: Vectors.sparse(n_features, sorted(numbers), [1.0] * len(numbers)), VectorUDT())
    n, toxic = rows.agg(F.count("toxic"), F.sum("toxic")).first()
    weighed = rows.select(F.col("toxic").cast("double").alias("label"), vector("numbers").alias("features"),
                          F.when(F.col("toxic") == 1, n / toxic - 1).otherwise(1.0).alias("share"))
    # Spark divides the loss by the sum of all shares, so the shrinkage is divided too.
    model = LogisticRegression(weightCol="share", regParam=SHRINKAGE / (2 * (n - toxic)), standardization=False,
                               maxIter=STEPS).fit(weighed)
    return model.coefficients.toArray(), model.intercept


def _distinct_texts(labelled: DataFrame) -> DataFrame:
    """One row of each group of near copies, so that no copied text counts twice."""
    for near in ("shape_1", "shape_2"):
        row = F.min_by(F.struct("*"), "doc_id")
        labelled = labelled.groupBy("toxic", F.col(near).alias("near")).agg(row.alias("row")).select("row.*")
    return labelled


def common_words(texts: DataFrame) -> dict[str, float]:
    """The most common words of the column ``text``, with the log10 of their shares."""
    word = F.explode(F.split(F.lower(F.decode("text", "utf-8")), r"[^\p{L}]+")).alias("word")
    counts = texts.select(word).where("word != ''").groupBy("word").count().where("count > 1")
    rows = counts.orderBy(F.desc("count"), "word").limit(LEXICON_WORDS).collect()
    total = sum(n for _, n in rows)
    return {w: math.log10(n / total) for w, n in rows}


def learned_features(labelled: DataFrame, model: Broadcast) -> tuple[dict[bytes, float], float]:
    """What tells toxic texts from clean ones, with its weights, and the
    constant of the regression: learned from all rows of ``labelled``
    (``row, doc_id, toxic, text``; ``row`` numbers them)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, str] = {}
        for batch in batches:
            words = [plain_text(t.as_py() or b"", model.value[0], memo, model.value[1]).split() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], *[pa.array([shape(w, seed) for w in words], pa.int64()) for seed in (1, 2)],
                pa.array([sorted(set(w)) for w in words], pa.list_(pa.binary()))],
                names=["row", "doc_id", "toxic", "shape_1", "shape_2", "words"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()
        for batch in batches:
            for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[toxic].update(features(words.as_py()))
                held[toxic][b""] += 1  # the number of texts
        names = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(names, pa.binary()), *[pa.array([held[k][f] for f in names], pa.int64()) for k in (1, 0)]],
            names=["feature", "toxic", "clean"])

    texts = labelled.select("row", "doc_id", "toxic", "text").mapInArrow(
        read, "row long, doc_id long, toxic int, shape_1 long, shape_2 long, words array<binary>")
    texts = stored(texts, "labelled-words")
    chosen = stored(_distinct_texts(texts.drop("words")).select("row"), "distinct-rows")
    distinct = texts.join(chosen, "row", "left_semi").select("toxic", "words")
    counts = distinct.mapInArrow(counted, "feature binary, toxic long, clean long")
    counts = checkpointed(counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = counts.where(F.length("feature") == 0).select("toxic", "clean").first() or (0, 0)
    if not all(totals):
        return {}, 0.0
    names = sorted(bytes(f) for f, in telling(counts.where(F.length("feature") > 0), *totals).select("feature").collect())
    number = {f: k for k, f in enumerate(names)}

    @F.arrow_udf(ArrayType(IntegerType()))
    def numbered(words: pa.Array) -> pa.Array:
        return pa.array([[number[f] for f in features(w.as_py()) if f in number] for w in words], pa.list_(pa.int32()))

    rows = checkpointed(distinct.select("toxic", numbered("words").alias("numbers")))
    if sum(totals) > FITTED_AT_ONCE and names:
        found, constant = fitted_by_spark(rows, len(names))
    else:
        few = rows.collect()
        found, constant = fitted([r.numbers for r in few], [r.toxic for r in few], len(names))
    return dict(zip(names, found.tolist())), constant


def marks_automaton(marks: dict[bytes, float]) -> ahocorasick.Automaton:
    """The automaton over all telling features, each with its weight."""
    automaton = ahocorasick.Automaton()
    for name, weight in marks.items():
        automaton.add_word(name.decode("latin-1"), (name, weight))
    automaton.make_automaton()
    return automaton


def score(text: bytes, automaton: ahocorasick.Automaton, constant: float) -> float:
    """The chance that a plain text is toxic, by its distinct features."""
    if not len(automaton) or not text.strip():
        return 0.0
    found = dict(value for _, value in automaton.iter(text.decode("latin-1")))
    return 1 / (1 + math.exp(-max(-700.0, constant + sum(found.values()))))


def with_labels(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` joined with their labels. Only where the labels are too many to
    be sent to every executor are the texts shuffled."""
    return texts.join(F.broadcast(known) if known.count() <= LABELS_SENT else known, "doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", output: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``output``: how likely each whole text is toxic, 0 to 1.

    The classifier learns from all rows of ``labels``; the spelling model that
    restores disguised words from all texts. A null or empty text scores 0, as
    do all texts where no label teaches anything; labels without id or value
    are ignored; an existing column ``output`` is replaced.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    known = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    known = stored(known.where("doc_id IS NOT NULL AND toxic IN (0, 1)"), "labels")
    labelled = with_labels(texts, known)
    labelled = stored(labelled.withColumn("row", F.monotonically_increasing_id()), "labelled-texts")
    context = docs.sparkSession.sparkContext
    lexicon = common_words(labelled)
    model = context.broadcast((spelling_model(byte_trigrams(texts.select("text"))), lexicon))
    marks, constant = learned_features(labelled, model)
    automaton = context.broadcast(marks_automaton(marks))

    @F.arrow_udf(DoubleType())
    def scored(values: pa.Array) -> pa.Array:
        memo: dict[str, str] = {}
        return pa.array([score(plain_text(v.as_py() or b"", model.value[0], memo, model.value[1]), automaton.value, constant) for v in values], pa.float64())

    return docs.withColumn(output, scored(F.col(text).cast("binary")))
