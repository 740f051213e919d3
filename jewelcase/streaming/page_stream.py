"""Delivered pages loaded as a stream.

Each micro-batch of pages is loaded, in fetch-time order, on top of the
current catalog and published as a new version. Everything a batch leaves
behind, its new rows, its audit and the ids of its pages, is written to one
folder before the version that names this folder is published. The versions
thus tell which batches count: a stop at any point loses and repeats nothing,
and a page delivered again in a later batch is not loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jewelcase import schema as S
from jewelcase.catalog import CatalogStore


def page_stream(spark: SparkSession, pages_path: str, max_files: int | None = None) -> DataFrame:
    """Delivered pages as a stream; a batch takes all waiting files, or ``max_files``."""
    reader = spark.readStream.schema(S.SEARCH_PAGES)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(pages_path)


def audit(store: CatalogStore, work_dir: str) -> DataFrame:
    """The outcome of every item the stream has loaded so far."""
    from jewelcase.plans.pages import loads_under, read_audits

    return read_audits(store.spark, loads_under(store, f"{work_dir}/batches"))


def load_batch(store: CatalogStore, batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Load one micro-batch of pages, unless that batch is already in the store."""
    from jewelcase.plans.pages import load_pages, loads_under

    spark = store.spark
    if store.has_applied(work_dir, batch_id) or batch.isEmpty():
        return
    loads = loads_under(store, f"{work_dir}/batches")
    if loads:
        seen = spark.read.schema("page_id bigint").parquet(*[f"{d}/pages" for d in loads])
        batch = batch.join(seen, "page_id", "left_anti")
    run_dir = f"{work_dir}/batches/{batch_id:06d}-{uuid.uuid4().hex[:8]}"
    batch.select("page_id").distinct().write.parquet(f"{run_dir}/pages")
    load_pages(store, batch, run_dir, batch=(work_dir, batch_id))


def ingest(store: CatalogStore, stream: DataFrame, work_dir: str) -> DataFrame:
    """Load every available batch of pages; return the running item audit."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: load_batch(store, batch, batch_id, work_dir))
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return audit(store, work_dir)
