"""Connected components of a large graph by alternating large-star and
small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import checkpointed

# Links that one task takes on: few links would else leave many tiny files at every step.
TASK_LINKS = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    joined = down.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return joined.union(least.select("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (two columns of ids) that
    is not the smallest of its component; ``component`` is the smallest.

    Links in either direction, repeated links and links of a node with itself
    are fine; links with a null are ignored.
    """
    u, v = (F.col(c).alias(name) for c, name in zip(links.columns, "uv"))
    edges = checkpointed(links.select(u, v).where("u != v").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now
        tasks = now[0] // TASK_LINKS + 1
        large = _large_star(edges.coalesce(tasks)).coalesce(tasks).distinct().coalesce(tasks)
        edges = checkpointed(_small_star(large).coalesce(tasks).distinct().coalesce(tasks))
