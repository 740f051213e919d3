"""Price statistics of every artist, kept current from two streams of requests.

Price and delete requests form one stream of events, so one checkpoint covers
both feeds and a restart goes on where both stopped. Every batch writes the
statistics that hold after it. They are taken from the CD table of that batch, in
one pass that adds up each partition first: a minimum or maximum whose CD was
deleted or repriced goes by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase import schema as S
from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.functions.money import price_stats_columns
from jewelcase.operators.prices import delete_events, price_events
from jewelcase.streaming.event_stream import applied_batch, apply_events, run_available

_STATS = "artist string, cds bigint, " + ", ".join(
    f"{name}_{price} decimal(6,2)" for name in ("avg", "min", "max") for price in ("new", "used")
)


def request_events(spark: SparkSession, prices: str, deletes: str, max_files: int | None = None) -> DataFrame:
    """Both feeds as one stream of events; a batch takes all waiting files, or ``max_files`` of each feed."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    priced = price_events(reader.schema(S.PRICE_FEED).parquet(prices))
    return priced.unionByName(delete_events(reader.schema(S.DELETE_REQUESTS).parquet(deletes)))


def cd_store(spark: SparkSession, cd_path: str, root: str) -> CatalogStore:
    """A store for CDs alone, as statistics need no discs; an existing one stays as it is."""
    store = CatalogStore(spark, root)
    if store.current(refresh=True) is None:
        store.publish(Catalog.empty(spark), paths={"cd": cd_path})
    return store


def artist_stats(cd: DataFrame) -> DataFrame:
    """Number of CDs and price summary of every artist that has a name."""
    named = cd.where(F.col("artist").isNotNull())
    return named.groupBy("artist").agg(F.count(F.lit(1)).alias("cds"), *price_stats_columns())


def apply_batch(store: CatalogStore, events: DataFrame, batch_id: int, work_dir: str) -> None:
    """Apply one micro-batch and write the statistics after it."""
    write = lambda cd: artist_stats(cd).write.mode("append").parquet(f"{work_dir}/stats/batch={batch_id}")
    apply_events(store, events, batch_id, work_dir, before_publishing=write)


def current_stats(store: CatalogStore, work_dir: str) -> DataFrame:
    """The statistics after the last applied batch, or of the stored CDs before the first."""
    last = applied_batch(store, work_dir)
    if last < 0:
        return artist_stats(store.read(refresh=False).cd)
    # A batch that ran twice wrote equal rows twice.
    return store.spark.read.schema(_STATS).parquet(f"{work_dir}/stats/batch={last}").distinct()


def follow(store: CatalogStore, events: DataFrame, work_dir: str) -> DataFrame:
    """Apply everything that waits; return the statistics after it."""
    run_available(events, lambda batch, batch_id: apply_batch(store, batch, batch_id, work_dir), work_dir)
    return current_stats(store, work_dir)
