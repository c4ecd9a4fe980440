"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder; later reads don't repeat the work."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Maps every linked id but the smallest of its component to that smallest one: columns node, component.

    Each round joins every id to the smallest id around it, first on the side
    of larger ids, then on that of smaller ones, until each component is a star
    around its smallest id. The number of rounds grows with the logarithm of
    the longest chain. Null ids and links of an id to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter(f"`{a}` <> `{b}`").distinct()
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = around.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        outer = around.filter("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        lowest = outer.groupBy("node").agg(F.min("other").alias("low"))
        inner = outer.join(lowest, "node").filter("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = checkpointed(inner.unionByName(lowest.select("node", F.col("low").alias("other"))).distinct())
