"""Copying a catalog to and from a relational database over JDBC.

Writes go parents first (cd, disc, track) so a database with foreign keys
accepts them; each table is written in parallel by the DataFrame's
partitions with batched inserts. Reads are split into ranges over a
numeric column so many connections read in parallel; ASIN-keyed tables
are split on a hash bucket computed in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase import schema as S
from jewelcase.catalog import TABLES, Catalog

_SCHEMAS = {"cd": S.CD, "disc": S.DISC, "track": S.TRACK}


def write_catalog(catalog: Catalog, url: str, properties: dict[str, str], prefix: str = "") -> None:
    """Write the three tables, parents first, replacing existing tables."""
    for name in TABLES:
        catalog.table(name).write.option("batchsize", 10_000).jdbc(
            url, f"{prefix}{name}", mode="overwrite", properties=properties
        )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
) -> DataFrame:
    """Read one table split into ``partitions`` ranges of ``partition_column``."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )


def read_catalog(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    partitions: int,
    bucket_sql: str,
    prefix: str = "",
) -> Catalog:
    """Read the three tables back in parallel.

    ``bucket_sql`` is the database's expression for a non-negative integer
    bucket of a text column, with ``{col}`` standing for the column; the
    tables are read through subqueries adding that bucket, split into
    ``partitions`` ranges, and the bucket column is dropped again.
    """
    parts = {}
    for name in TABLES:
        key = "asin" if name == "cd" else "cd_asin"
        cols = ", ".join(f.name for f in _SCHEMAS[name].fields)
        sub = f"(SELECT {cols}, {bucket_sql.format(col=key)} AS jc_bucket FROM {prefix}{name}) t"
        df = read_table(spark, url, sub, properties, "jc_bucket", 0, partitions, partitions)
        parts[name] = df.drop("jc_bucket").select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in _SCHEMAS[name].fields]
        )
    return Catalog(**parts)


def roundtrip_counts(before: Catalog, after: Catalog) -> DataFrame:
    """Row counts of every table before and after, one row per table."""
    from functools import reduce

    from pyspark.sql import functions as F

    sides = []
    for t in TABLES:
        for side, catalog in (("written", before), ("read", after)):
            sides.append(
                catalog.table(t).agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(t).alias("table_name"), F.lit(side).alias("side"), "n"
                )
            )
    counts = reduce(DataFrame.unionByName, sides)
    return counts.groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "written", F.col("n"))).alias("written"),
        F.max(F.when(F.col("side") == "read", F.col("n"))).alias("read"),
    )
