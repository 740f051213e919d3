"""Session helpers: where a job keeps the tables it writes along the way."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: Rows that a task sorts or groups, on average.
TASK_ROWS = 250_000


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local-mode session without that setting
    gets a fresh folder of its own, and it is registered as the checkpoint
    folder so ``DataFrame.checkpoint()`` uses it too.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their intermediate tables and stream checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="jewelcase-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """To how many tasks to deal rows that are sorted or grouped, so that a task's memory doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def write_partitioned(df, path: str, column: str, values: list[str]) -> None:
    """Write ``df`` partitioned by ``column`` and make sure every listed
    value has its folder, empty when no row has that value, so each
    ``column=value`` folder can be read as a table.

    Rows per value are counted while the data is written (an observation
    on the same job), so empty folders cost a write only when needed.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation(f"rows-per-{column}-{uuid.uuid4().hex[:12]}")
    counts = [F.count(F.when(F.col(column) == F.lit(v), F.lit(1))).alias(f"n{i}") for i, v in enumerate(values)]
    df.observe(seen, *counts).write.mode("errorifexists").partitionBy(column).parquet(path)
    rows = seen.get
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for i, value in enumerate(values):
        if not rows.get(f"n{i}"):
            empty.write.mode("append").parquet(f"{path}/{column}={value}")
