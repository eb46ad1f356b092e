"""Totals that a stream adds to, batch by batch.

Each batch writes the totals of its own rows to a new folder and publishes it
under its number with one committed file. A stop at any point loses nothing: an
unpublished batch is replayed, and a published one is not counted again.
Readers sum the parts. Sixteen parts of a size are merged into a larger one, so
that a row is rewritten a few times in all, not once per batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PARTS = "first long, last long, level int, folder string"
MERGED_PARTS = 16


class StreamTotals:
    """Sums of the long column ``total`` per ``keys``, stored under ``root``.

    ``schema`` names all columns. The table belongs to one stream and its
    checkpoint, whose batch numbers it keeps.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, total: str):
        self.spark, self.root, self.schema, self.total = spark, root, schema, total
        self.keys = [c for c in spark.createDataFrame([], schema).columns if c != total]

    def _parts(self) -> list[Row]:
        """The published parts, without those that a merged one holds."""
        try:
            parts = self.spark.read.schema(PARTS).parquet(os.path.join(self.root, "parts")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        current: list[Row] = []
        for part in sorted(parts, key=lambda p: (p.first, -p.last)):
            if not current or part.last > current[-1].last:
                current.append(part)
        return current

    def _sums(self, parts: list[Row]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[p.folder for p in parts])
        return rows.groupBy(*self.keys).agg(F.sum(self.total).alias(self.total))

    def _publish(self, rows: DataFrame, first: int, last: int, level: int) -> None:
        folder = os.path.join(self.root, "data", uuid.uuid4().hex[:12])
        # In the order of the keys, a reader of few keys skips most pages.
        rows.select(*self.keys, self.total).sortWithinPartitions(*self.keys).write.parquet(folder)
        part = self.spark.createDataFrame([(first, last, level, folder)], PARTS)
        part.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "parts"))

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Add the totals of a batch, unless it is already counted."""
        if any(p.first <= batch_id <= p.last for p in self._parts()):
            return
        self._publish(rows, batch_id, batch_id, 0)
        level = 0
        while len(same := [p for p in self._parts() if p.level == level]) >= MERGED_PARTS:
            level += 1
            self._publish(self._sums(same), same[0].first, same[-1].last, level)

    def read(self) -> DataFrame:
        """The totals of all batches so far; no rows before the first."""
        return self._sums(self._parts())
