"""Releases: several tables that are published together or not at all.

The tables of a release are written to a folder of their own. It becomes the
current release when its name is appended to the manifest, which is a single
committed file; a run that stops before that leaves the old release in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Releases:
    """The releases under a lasting folder.

    The current and the previous release stay readable. Older ones leave the
    manifest; their folders are deleted if this object wrote them, and are
    else listed by ``retired`` for whoever owns the storage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: set[str] = set()

    def _published(self) -> list[str]:
        """The folders of all releases, the newest first."""
        try:
            rows = self.spark.read.schema("number int, folder string").parquet(os.path.join(self.root, "manifest"))
            return [r.folder for r in rows.orderBy(F.desc("number")).collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Write all tables, then make them the current release."""
        folder = os.path.join(self.root, f"release-{uuid.uuid4().hex[:12]}")
        self._written.add(folder)
        for name, table in tables.items():
            table.write.parquet(os.path.join(folder, name))
        number = len(self._published()) + 1
        self.spark.createDataFrame([(number, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(
            os.path.join(self.root, "manifest"))
        for old in self.retired():
            if old in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.remove(old)

    def read(self, table: str, back: int = 0) -> DataFrame:
        """A table of the current release, or of the previous one (``back=1``)."""
        if back not in (0, 1):
            raise ValueError("only the current and the previous release are kept")
        return self.spark.read.parquet(os.path.join(self._published()[back], table))

    def retired(self) -> list[str]:
        """The folders of releases before the previous one."""
        return self._published()[2:]


def changes_between(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row, ``n_rows, added, removed, changed``: how ``new`` differs from
    ``old``. Both hold each key once; two nulls are equal."""
    side = lambda table, name: table.select(*keys, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), keys, "full_outer")
    here, there = F.col("new").isNotNull(), F.col("old").isNotNull()
    return both.agg(F.count_if(here).alias("n_rows"), F.count_if(here & ~there).alias("added"), F.count_if(there & ~here).alias("removed"),
                    F.count_if(here & there & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
