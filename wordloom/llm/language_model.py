"""Language-model scores: the code length of every document by prediction by
partial matching, and its words' probability under plain frequencies, to
compare it with."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.byte_model import CHUNK_BYTES, chunk_grams, gram_logs, lists, text_scores
from wordloom.session import checkpointed, stored

# Words used for more than one in so many tokens are sent to all tasks: there are
# fewer than this many of them, whatever the corpus. The others are sent to the
# chunks that use them.
FREQUENT_SHARE = 200_000
# Stands for the end of a text among its words, which are never empty.
END_WORD = b""
SMOOTHING = 0.1
# Rows that a task holds at once.
TEXTS_AT_ONCE, HELD_WORDS = 2_000, 500_000


def held_out(doc_id: str = "doc_id", folds: int = 10) -> Column:
    """Whether a document is kept out of training: a fixed part of all ids; no null id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def tokens(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text and its end."""
    return [*(text or b"").lower().split(), END_WORD]


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chunk, word, seen`` rows with the words of a chunk in lists, since single rows are slow to pass on."""
    def together() -> list[pa.RecordBatch]:
        lists_of = pa.Table.from_batches(held).group_by("chunk").aggregate([("word", "list"), ("seen", "list")])
        return lists_of.select(["chunk", "word_list", "seen_list"]).rename_columns(["chunk", "word", "seen"]).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > HELD_WORDS:
            yield from together()
            held.clear()
    if held:
        yield from together()


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.

    The models learn from all documents that are not held out. ``score`` is
    the log10 probability of the whole lower-cased text and its end: every byte
    is predicted from the longest context that the training part knows, of up
    to five bytes. ``base_score`` is that of its words and its end under
    smoothed frequencies alone, and ``n_known`` says how many of these
    ``n_tokens`` the training part has. A null text is an
    empty one, which has its end as the only token; repeated rows each keep
    their result; other columns of ``docs`` are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    docs = docs.withColumn("held_out", held_out("doc_id", folds))
    context = docs.sparkSession.sparkContext
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = max(math.ceil(size / CHUNK_BYTES), context.defaultParallelism)
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def counted(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """A chunk's grams and, in the last row, its words, with their counts in
        the texts to learn from."""
        texts: tuple[list[bytes], list[bytes]] = [], []
        for t, held in zip(rows["text"], rows["held_out"].to_pylist()):
            texts[held].append((t.as_py() or b"").lower())
        words = Counter(w for t in texts[0] for w in tokens(t))
        for t in texts[1]:
            words.update(dict.fromkeys(tokens(t), 0))
        made = chunk_grams(*texts, chunks)
        sizes = [0] * (len(made) - 1) + [len(words)]
        return made.append_column("words", lists([*words], sizes)).append_column("uses", lists([*words.values()], sizes)).append_column(
            "chunk", pa.array([key[0].as_py()] * len(made), pa.int32()))

    found = stored(docs.select("chunk", "text", "held_out").groupBy("chunk").applyInArrow(
        counted, "part int, codes array<long>, counts array<long>, words array<binary>, uses array<long>, chunk int"), "counts")
    used = found.where("part IS NULL").select("chunk", F.explode(F.arrays_zip("words", "uses")).alias("w")).select(
        "chunk", F.col("w.words").alias("word"), F.col("w.uses").alias("n"))
    words = checkpointed(used.groupBy("word").agg(F.sum("n").alias("seen")).where("seen > 0"))
    trained, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    below = trained + SMOOTHING * (distinct + 1)
    frequent = words.where(F.col("seen") * FREQUENT_SHARE > trained)
    shared = context.broadcast({bytes(w): n for w, n in frequent.collect()})
    rare = used.join(words.where(F.col("seen") * FREQUENT_SHARE <= trained), "word")
    rare = rare.select("chunk", "word", "seen").mapInArrow(_by_chunk, "chunk int, word array<binary>, seen array<long>")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The scores of a chunk's texts, which come with its grams and rare words."""
        rows = pa.Table.from_batches(batches)
        given = rows.filter(pc.is_valid(rows["codes"]))
        codes, logs = (given[c].combine_chunks().flatten().to_numpy() for c in ("codes", "logs"))
        order = np.argsort(codes)
        codes, logs = codes[order], logs[order]
        given = rows.filter(pc.is_valid(rows["word"]))
        known = shared.value | dict(zip(*(given[c].combine_chunks().flatten().to_pylist() for c in ("word", "seen"))))
        rows = rows.filter(pc.is_valid(rows["held_out"])).select(["doc_id", "held_out", "text"]).combine_chunks()
        for batch in rows.to_batches(TEXTS_AT_ONCE):
            texts = [(t.as_py() or b"").lower() for t in batch.column(2)]
            seen = [np.array([known.get(w, 0) for w in tokens(t)], np.float64) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(n) for n in seen], pa.int64()),
                pa.array([int((n > 0).sum()) for n in seen], pa.int64()), pa.array([trained] * len(seen), pa.int64()),
                pa.array([float(np.log10((n + SMOOTHING) / below).sum()) for n in seen], pa.float64()),
                pa.array(text_scores(texts, lambda found: logs[np.searchsorted(codes, found)]), pa.float64())],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    together = docs.unionByName(gram_logs(found), allowMissingColumns=True).unionByName(rare, allowMissingColumns=True)
    return together.groupBy("chunk").applyInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                          "train_tokens long, base_score double, score double")
