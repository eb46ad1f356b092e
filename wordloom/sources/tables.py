"""The review tables as DataFrames.

A table folder holds one parquet file per table, named ``<table>.parquet``.
Reading goes through ``spark.read.parquet``, so filters and column pruning
reach the scan.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_side_file


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def visible(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows of data files only: files named ``_*`` or ``.*`` are side files."""
    return lines.where(~is_side_file(path_col))


# Documents whose terms one task sorts in a few hundred MB of memory.
SORTED_DOCUMENTS = 20_000


def in_small_parts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Stored documents dealt out for a sort of all their terms: in parts of
    bounded size, however large the splits are that they are read in."""
    parts = math.ceil(count_rows(docs) / SORTED_DOCUMENTS)
    few = max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions())
    return docs.repartition(parts, id_col) if parts > few else spread(docs, (id_col,))


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Repartition an input that arrives in fewer partitions than the cluster
    has cores (a single large unsplittable file), so that tokenizing runs in
    parallel. A well-split input is returned unchanged.

    With ``keys`` the rows are hash-partitioned on them, which is
    deterministic without the local sort a round-robin repartition needs.
    Twice as many partitions as cores even out documents of unequal length.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    target = 2 * cores
    return df.repartition(target, *keys) if keys else df.repartition(target)


def count_rows(df: DataFrame) -> int:
    """Row count as a plain number (one small job)."""
    return int(df.select(F.count(F.lit(1))).first()[0])
