"""Price and delete requests that arrive in batches, folded into the CD table.

Requests take effect in the order of their event time, whatever order they
arrive in. For every CD the stream keeps which request was applied last, so
most requests of a batch need no look at earlier ones:

* a request behind the last one of its CD is a copy or late. Only then is the
  log of requests read, and only for the time span of such requests;
* CDs with a late request are replayed from the log, on the CD as it was
  before the stream's first batch;
* all others go on from their current state.

Each batch publishes one catalog version that names the stream and the batch. A
batch that runs again after a failure finds itself applied and is skipped. What
it wrote before the failure is written again; readers take such rows once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import CatalogStore
from jewelcase.functions.keys import asin_key
from jewelcase.operators.prices import replay_events
from jewelcase.plans.changes import write_fold
from jewelcase.session import tasks_for

_EVENT = "_event string, _at timestamp, request_id bigint, asin string, q_cents bigint"
_ORDER = "struct<_at: timestamp, request_id: bigint, _event: string>"


def applied_batch(store: CatalogStore, work_dir: str) -> int:
    """The last batch of the stream that the store holds; -1 before the first."""
    return (store.current(refresh=True)["batches"] or {}).get(work_dir, -1)


def apply_events(
    store: CatalogStore,
    events: DataFrame,
    batch_id: int,
    work_dir: str,
    before_publishing: Callable[[DataFrame], None] | None = None,
) -> None:
    """Fold one micro-batch of events into the store's CDs, unless it is already in them.

    ``events`` are those of :func:`~jewelcase.operators.prices.price_events` and
    ``delete_events``. ``before_publishing`` gets the new CD table before others
    can see it, to write what is derived from it; it may run twice for a batch.
    """
    applied = applied_batch(store, work_dir)
    if applied >= batch_id or events.isEmpty():
        return
    spark = store.spark
    log, newest_dir = f"{work_dir}/requests", f"{work_dir}/newest"
    run_dir = f"{work_dir}/batches/{batch_id:06d}-{uuid.uuid4().hex[:8]}"
    order = F.struct("_at", "request_id", "_event")

    events.sortWithinPartitions("_at").write.mode("append").parquet(f"{log}/batch={batch_id}")
    batch = spark.read.schema(_EVENT).parquet(f"{log}/batch={batch_id}")
    # Copies have equal ids, so they meet in one task.
    batch = batch.repartition(tasks_for(spark, batch.count()), "request_id").distinct().withColumn("_key", asin_key("asin"))
    in_batch = batch.where("_key is not null").groupBy("_key").agg(F.max(order).alias("newest"))
    cd = store.read(refresh=False).cd
    if applied < 0:
        fresh, newest = batch, in_batch
    else:
        earlier = spark.read.schema(f"{_EVENT}, batch bigint").parquet(log).where(F.col("batch") <= applied)
        before = spark.read.schema(f"_key string, newest {_ORDER}").parquet(f"{newest_dir}/batch={applied}")
        newest = before.unionByName(in_batch).groupBy("_key").agg(F.max("newest").alias("newest"))
        # Requests stream past hash tables of CDs in both joins by CD, so those of a busy CD aren't sorted.
        marked = batch.join(before.groupBy("_key").agg(F.max("newest").alias("newest")).hint("shuffle_hash"), "_key", "left")
        behind = F.coalesce(order <= F.col("newest"), F.lit(False))
        marked.select(*batch.columns, behind.alias("behind")).write.parquet(f"{run_dir}/marked")
        marked = spark.read.parquet(f"{run_dir}/marked")
        fresh = marked.where("not behind").drop("behind")
        span = marked.where("behind").agg(F.min(F.unix_micros("_at")), F.max(F.unix_micros("_at"))).first()
        if span[0] is not None:
            start, end = (F.timestamp_micros(F.lit(at)) for at in span)
            seen = earlier.where(F.col("_at").between(start, end)).select("request_id", "_event")
            late = marked.where("behind").drop("behind").join(seen, ["request_id", "_event"], "left_anti")
            late.select(*batch.columns).write.parquet(f"{run_dir}/late")
            late = spark.read.schema(batch.schema).parquet(f"{run_dir}/late")
            fresh = fresh.unionByName(late)
            if not late.isEmpty():
                # A CD stored since the stream began has no earlier state; late requests apply to it as it is.
                first = store.before_stream(work_dir).cd.withColumn("_key", asin_key("asin"))
                again = first.join(late.select("_key").distinct(), "_key", "left_semi")
                again.write.parquet(f"{run_dir}/replayed")
                again = spark.read.schema(first.schema).parquet(f"{run_dir}/replayed")
                keyed = cd.withColumn("_key", asin_key("asin"))
                # CDs deleted since then stay deleted.
                cd = keyed.join(again.select("_key"), "_key", "left_anti").unionByName(
                    again.join(keyed.select("_key"), "_key", "left_semi")
                ).drop("_key")
                logged = earlier.drop("batch").withColumn("_key", asin_key("asin"))
                fresh = fresh.unionByName(logged.join(again.select("_key").hint("shuffle_hash"), "_key", "left_semi"))
    newest.write.mode("append").parquet(f"{newest_dir}/batch={batch_id}")
    cd_path, _ = write_fold(replay_events(cd, fresh.drop("_key")), f"{run_dir}/fold")
    if before_publishing is not None:
        before_publishing(spark.read.schema(cd.schema).parquet(cd_path))
    store.publish(keep=("disc", "track"), paths={"cd": cd_path}, batch=(work_dir, batch_id))


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], work_dir: str) -> None:
    """Pass everything that waits to ``apply``, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
