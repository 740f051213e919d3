"""Deleting CDs with the cascade to their discs and tracks.

A request deletes a CD when its ASIN names a stored CD (trailing spaces
ignored); an unknown or null ASIN deletes nothing. Removing a CD removes
every disc row and track row whose CD key matches it, as the catalog's
cascading foreign keys do; other rows, orphans included, stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key


def deleted_keys(cd: DataFrame, requests: DataFrame) -> DataFrame:
    """Keys of stored CDs named by at least one request (column ``_key``)."""
    named = requests.where(F.col("asin").isNotNull()).select(asin_key("asin").alias("_key"))
    return cd.select(asin_key("asin").alias("_key")).join(named, "_key", "left_semi").distinct()


def without_keys(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose CD key is not in ``keys``."""
    return df.withColumn("_key", asin_key(key_column)).join(keys, "_key", "left_anti").drop("_key")


def delete_cds(catalog: Catalog, requests: DataFrame) -> Catalog:
    """The catalog after the requests: CDs removed with their discs and tracks."""
    keys = deleted_keys(catalog.cd, requests)
    return Catalog(
        without_keys(catalog.cd, "asin", keys),
        without_keys(catalog.disc, "cd_asin", keys),
        without_keys(catalog.track, "cd_asin", keys),
    )


def delete_audit(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Outcome of every distinct request, in request-time order per CD.

    The first request (by time, then id) naming a stored CD deletes it; any
    other is ``not_found``. The first request per key is a ``min`` over
    (time, id), which aggregates partially on every partition, so a CD named
    by very many requests is no hotter than any other key. ``discs`` and
    ``tracks`` count the rows the cascade removed with the CD.
    """
    reqs = requests.dropDuplicates(["request_id"]).withColumn("_key", asin_key("asin"))
    cd_keys = catalog.cd.select(asin_key("asin").alias("_key")).distinct()
    first = (
        reqs.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .join(cd_keys, "_key", "left_semi")
    )
    discs = catalog.disc.groupBy(asin_key("cd_asin").alias("_key")).agg(F.count(F.lit(1)).alias("_discs"))
    tracks = catalog.track.groupBy(asin_key("cd_asin").alias("_key")).agg(F.count(F.lit(1)).alias("_tracks"))
    deleted = F.coalesce(F.col("_first.request_id") == F.col("request_id"), F.lit(False))
    return (
        reqs.join(first, "_key", "left")
        .join(discs, "_key", "left")
        .join(tracks, "_key", "left")
        .select(
            "request_id",
            "asin",
            F.when(deleted, F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
            F.when(deleted, F.coalesce("_discs", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("discs"),
            F.when(deleted, F.coalesce("_tracks", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("tracks"),
        )
    )
