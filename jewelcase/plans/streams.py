"""Stream jobs over the request feeds and the delivered pages.

Each job takes a working folder; a later run with the same folder goes on
where the last one stopped. Without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase.catalog import CatalogStore
from jewelcase.plans.changes import CATALOG_AFTER_CHANGES_SQL
from jewelcase.plans.stats import STATS_COLUMNS
from jewelcase.session import new_work_dir
from jewelcase.sources.tables import delete_requests_path, price_feed_path, search_pages_path, table_path
from jewelcase.streaming import artist_stats, page_stream, price_stream


def price_feed_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The CD table after the whole feed, applied as a stream in arrival order."""
    work = work_dir or new_work_dir(spark, "price-stream")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    price_stream.apply_stream(store, price_stream.request_stream(spark, price_feed_path(base_dir)), work)
    return store.read(refresh=False).cd


LIVE_ARTIST_STATS_SQL = f"""
SELECT artist, count(*) AS cds, {STATS_COLUMNS} FROM ({CATALOG_AFTER_CHANGES_SQL}) WHERE artist IS NOT NULL GROUP BY artist
"""


def live_artist_stats(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every artist's price statistics, kept current while price and delete requests arrive."""
    work = work_dir or new_work_dir(spark, "artist-stats")
    store = artist_stats.cd_store(spark, table_path(base_dir, "legacy_cd"), f"{work}/catalog")
    events = artist_stats.request_events(spark, price_feed_path(base_dir), delete_requests_path(base_dir))
    return artist_stats.follow(store, events, work)


def daily_price_requests(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct and valid price requests per CD and request day, from a stream."""
    return price_stream.run_daily_counts(
        price_stream.request_stream(spark, price_feed_path(base_dir)), work_dir or new_work_dir(spark, "daily-requests")
    )


def page_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pages loaded as a stream into the catalog; returns the running audit."""
    work = work_dir or new_work_dir(spark, "page-stream")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    return page_stream.ingest(store, page_stream.page_stream(spark, search_pages_path(base_dir)), work)
