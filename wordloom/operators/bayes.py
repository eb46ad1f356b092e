"""Multinomial naive Bayes over term counts, as two Spark aggregations.

Model rows: per class ``c`` a prior ``ln(D_c / D)`` (term null) and, for
every vocabulary term ``t``, ``ln((count_c(t) + 1) / (total_c + |V|))``
(Laplace smoothing). Classes are the values of a small label column (such
as a 1-10 rating), so fanning each term out to every class multiplies rows
by a bounded factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import body_terms
from wordloom.operators.tokens import explode_runs, explode_values, with_term_runs
from wordloom.session import checkpointed, stored


def _class_array(classes: DataFrame, label: str):
    """The classes as a literal array of structs (one entry per class)."""
    rows = classes.orderBy(label).collect()
    return F.array(*[F.struct(F.lit(r[label]).cast("int").alias(label), F.lit(r["total"]).cast("long").alias("total"))
                     for r in rows]), rows


def train(docs: DataFrame, label: str = "rating", text_col: str = "body") -> DataFrame:
    """``label, term, log_prob`` from documents with a label and a term."""
    train_docs = docs.where(F.col(label).isNotNull() & (F.size(body_terms(text_col)) > 0))
    counts = explode_runs(with_term_runs(train_docs.select(label, text_col), text_col), (label,))
    per_class_term = checkpointed(counts.groupBy(label, "term").agg(F.sum("n").alias("cnt")))
    class_docs = checkpointed(train_docs.groupBy(label).agg(F.count(F.lit(1)).alias("d_c")))
    totals = per_class_term.groupBy(label).agg(F.sum("cnt").alias("total"))
    classes_array, rows = _class_array(totals, label)
    if not rows:
        return docs.sparkSession.createDataFrame([], f"{label} int, term string, log_prob double")
    vocabulary = per_class_term.select("term").distinct()
    vocab_size = vocabulary.select(F.count(F.lit(1))).scalar()
    grid = explode_values(vocabulary, classes_array, "k", ("term",)).select(
        F.col(f"k.{label}").alias(label), "term", F.col("k.total").alias("total"))
    likelihood = grid.join(per_class_term, [label, "term"], "left").select(
        label, "term",
        F.ln((F.coalesce("cnt", F.lit(0)) + 1) / (F.col("total") + vocab_size)).alias("log_prob"))
    all_docs = class_docs.select(F.sum("d_c")).scalar()
    priors = class_docs.select(label, F.lit(None).cast("string").alias("term"),
                               F.ln(F.col("d_c") / all_docs).alias("log_prob"))
    return priors.unionByName(likelihood)


def predict(model: DataFrame, docs: DataFrame, label: str = "rating", text_col: str = "body",
            id_col: str = "doc_id") -> DataFrame:
    """``doc_id, predicted_<label>, score`` for documents with a term: the
    class with the largest ``prior + sum(n * log_prob)``, ties to the lowest
    class. Terms outside the model's vocabulary are ignored."""
    classes = model.where(F.col("term").isNull()).select(label, "log_prob").orderBy(label).collect()
    # One row per term with a weight for each class, so that terms aren't multiplied by
    # the classes. Stored, so that a common term's rows can be split among tasks.
    weights = stored(model.where(F.col("term").isNotNull()).groupBy("term").agg(*[
        F.sum(F.when(F.col(label) == c[label], F.col("log_prob"))).alias(f"w{k}") for k, c in enumerate(classes)]), "term-weights")
    counts = explode_runs(with_term_runs(docs.select(id_col, text_col), text_col), (id_col,))
    evidence = counts.join(weights, "term", "left").groupBy(id_col).agg(*[
        F.sum(F.col("n") * F.col(f"w{k}")).alias(f"e{k}") for k in range(len(classes))])
    best = F.array_max(F.array(*[
        F.struct((F.lit(c["log_prob"]) + F.coalesce(f"e{k}", F.lit(0.0))).alias("score"), F.lit(-c[label]).alias("neg"))
        for k, c in enumerate(classes)]))
    return evidence.select(id_col, best.alias("b")).select(
        id_col, (-F.col("b.neg")).cast("int").alias(f"predicted_{label}"), F.col("b.score").alias("score"))
