"""Numbering rows in a global sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the sorted data is checkpointed (so every later read sees the same
partitions in the same order), each partition is counted, the counts become
start offsets (one small row per partition, a size bounded by the partition
count, so broadcasting it is safe), and each row's number is its partition's
offset plus its place within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order``, materialized in the checkpoint folder."""
    from jewelcase.session import shared_root

    shared_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def number_sorted(sorted_df: DataFrame, column: str = "row_no", start: int = 1) -> DataFrame:
    """Number the rows of an already sorted, checkpointed DataFrame."""
    placed = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(column, (F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
