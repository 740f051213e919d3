"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """The component of every node that has a link to another node.

    ``links`` has two bigint columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node of its component. Each turn hangs the
    larger neighbours of every node, then the smaller ones, on the smallest
    neighbour, until every node hangs on the smallest of its component. The
    number of turns grows with the logarithm of the longest path. Every turn
    is written below ``work_dir``, which all executors must reach, so a lost
    executor costs one turn at most.
    """
    spark = links.sparkSession
    edges = links.toDF("a", "b").where("a != b")
    before = None
    turn = 0
    while True:
        edges = _hang(edges.union(edges.select("b", "a")), larger=True)
        edges = _hang(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger=False)
        path = f"{work_dir}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.schema("a bigint, b bigint").parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
        turn += 1


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest of them and ``a`` itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = edges.join(smallest, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))
    return out.where("a != b").distinct()
