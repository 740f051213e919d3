"""Jobs that apply pages, price requests and delete requests together, in time order."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.functions.keys import asin_key
from jewelcase.operators import load, prices, refresh, reports, timeline
from jewelcase.plans.pages import fields_of
from jewelcase.session import new_work_dir, write_partitioned
from jewelcase.sources.tables import read_delete_requests, read_legacy_cd, read_price_feed, read_search_pages


@dataclass(frozen=True)
class Replay:
    """A written replay of all feeds, with the judged items it applied."""

    work: str
    rows: DataFrame
    items: DataFrame


def replay_feeds(spark: SparkSession, base_dir: str) -> Replay:
    """Parse and judge all pages, then apply them with both request feeds to the stored CDs."""
    work = new_work_dir(spark, "all-feeds")
    items = load.item_reasons(fields_of(spark, base_dir))
    items.write.parquet(f"{work}/items")
    items = spark.read.schema(items.schema).parquet(f"{work}/items")
    valid = items.where(F.col("usable") & (F.size("reasons") == 0))
    rows = timeline.replay(read_legacy_cd(spark, base_dir), valid, read_price_feed(spark, base_dir), read_delete_requests(spark, base_dir))
    write_partitioned(rows, f"{work}/replay", "kind", [timeline.CD, timeline.PERIOD, timeline.OUTCOME])
    return Replay(work, spark.read.schema(rows.schema).parquet(f"{work}/replay"), items)


def catalog_from_all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CD left after everything that arrived, with its discs and tracks.

    Publishes the three tables as one new version and writes what became of
    every item and request.
    """
    replay = replay_feeds(spark, base_dir)
    timeline.outcomes(replay.rows, replay.items).write.parquet(f"{replay.work}/outcomes")
    store = CatalogStore.from_export(spark, base_dir, f"{replay.work}/catalog")
    store.publish(timeline.resulting_catalog(Catalog.from_export(spark, base_dir), replay.rows, replay.items))
    return reports.cd_contents(store.read(refresh=False))


def refresh_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CD after the newest valid item of each ASIN replaced what was stored, with how it got there.

    Publishes the three tables as one new version and writes the outcome of every item.
    """
    work = new_work_dir(spark, "refresh")
    stored = Catalog.from_export(spark, base_dir)
    items = refresh.judge_items(stored.cd, load.item_reasons(fields_of(spark, base_dir)))
    items.write.parquet(f"{work}/items")
    items = spark.read.schema(items.schema).parquet(f"{work}/items")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    store.publish(refresh.refresh(stored, items))
    taken = items.where(F.col("outcome").isin("added", "replaced")).select(asin_key("asin").alias("asin"), F.col("outcome").alias("status"))
    contents = reports.cd_contents(store.read(refresh=False)).join(taken, "asin", "left")
    return contents.select("asin", F.coalesce("status", F.lit("kept")).alias("status"), *contents.columns[1:-1])


def cd_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state each CD has had with its period of validity, written as a table."""
    replay = replay_feeds(spark, base_dir)
    history = timeline.history(replay.rows)
    history.write.parquet(f"{replay.work}/history")
    return spark.read.schema(history.schema).parquet(f"{replay.work}/history")


def feed_days(spark: SparkSession, base_dir: str) -> tuple[dt.date | None, dt.date | None]:
    """The UTC days of the earliest and the latest page or request."""
    times = (
        read_search_pages(spark, base_dir).select("fetched_at")
        .union(read_price_feed(spark, base_dir).select("requested_at"))
        .union(read_delete_requests(spark, base_dir).select("requested_at"))
    )
    day = prices.utc_day(F.col("fetched_at"))
    return tuple(times.agg(F.min(day), F.max(day)).first())


def monthly_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price statistics as they would have read at the end of each month."""
    first, last = feed_days(spark, base_dir)
    return timeline.monthly_stats(timeline.history(replay_feeds(spark, base_dir).rows), first, last)
