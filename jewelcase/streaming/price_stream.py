"""The price feed as a stream.

A batch takes all request files that are waiting, in whatever order they came.
Requests apply per CD in arrival order (received_at, then request id), each
once; see :mod:`jewelcase.streaming.event_stream` for late and repeated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase import schema as S
from jewelcase.catalog import CatalogStore
from jewelcase.operators.prices import daily_request_counts, price_events
from jewelcase.streaming.event_stream import apply_events, run_available


def request_stream(spark: SparkSession, feed_path: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream; a batch takes all waiting files, or ``max_files``."""
    reader = spark.readStream.schema(S.PRICE_FEED)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(feed_path)


def apply_batch(store: CatalogStore, batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Fold one micro-batch of requests into the store, unless that batch is already in it."""
    apply_events(store, price_events(batch, "received_at"), batch_id, work_dir)


def apply_stream(store: CatalogStore, stream: DataFrame, work_dir: str) -> None:
    """Fold every available micro-batch into the store, then stop."""
    run_available(stream, lambda batch, batch_id: apply_batch(store, batch, batch_id, work_dir), work_dir)


def run_daily_counts(stream: DataFrame, work_dir: str) -> DataFrame:
    """Take in everything available; return the counts per ASIN and request day so far.

    The stream only appends what the counts need to a log, exactly once per
    row. Counting the log finds copies and late requests however far apart
    they arrive.
    """
    log = f"{work_dir}/requests"
    query = (
        stream.select("request_id", "asin", "requested_at", "new_price")
        .writeStream.format("parquet")
        .option("path", log)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "request_id bigint, asin string, requested_at timestamp, new_price decimal(12,2)"
    return daily_request_counts(stream.sparkSession.read.schema(schema).parquet(log))
