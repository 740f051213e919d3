"""Readers for the catalog export and the request feeds.

Every reader takes the folder holding the tables and applies an explicit
schema, so nothing is inferred and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase import schema as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(table_path(base_dir, name))


def read_legacy_cd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "legacy_cd", S.CD)


def read_legacy_disc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "legacy_disc", S.DISC)


def read_legacy_track(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "legacy_track", S.TRACK)


def read_price_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "price_feed", S.PRICE_FEED)


def read_delete_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "delete_requests", S.DELETE_REQUESTS)


def read_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "search_pages", S.SEARCH_PAGES)


def stream_source_path(base_dir: str, name: str) -> str:
    """A path pattern a file stream source can watch for table ``name``.

    The stream source needs a folder or a glob pattern; the one-character
    class ``[t]`` makes the pattern a glob that matches exactly
    ``name.parquet``, whether that is one file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def price_feed_path(base_dir: str) -> str:
    return stream_source_path(base_dir, "price_feed")


def delete_requests_path(base_dir: str) -> str:
    return stream_source_path(base_dir, "delete_requests")


def search_pages_path(base_dir: str) -> str:
    return stream_source_path(base_dir, "search_pages")
