"""Slices of time of the events of busy CDs, so that no task has to sort all events of one CD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase import session


def busy(per_cd: DataFrame) -> DataFrame | None:
    """The ASINs with more events than a task should sort, None if there are none.

    ``per_cd`` has the number of events (``_n``) of each ASIN (``_key``).
    """
    found = per_cd.where(F.col("_key").isNotNull() & (F.col("_n") > session.TASK_ROWS))
    return None if found.isEmpty() else found


def uncut(events: DataFrame) -> DataFrame:
    """Events that are all in the only slice of their ASIN."""
    return events.withColumns({"slice": F.lit(0), "left": F.lit(0)})


def cut(events: DataFrame, busy: DataFrame, key: str, at: str) -> DataFrame:
    """Events with their ``slice``, and with how many slices of their ASIN follow it (``left``).

    Slices end between two moments of the column ``at``. Only the ASINs in ``busy``
    can have more than one, by how many of ``events`` they have.
    """
    parts = -(-busy.agg(F.max("_n")).first()[0] // session.TASK_ROWS)
    # The times are taken for as many slices as the busiest ASIN needs; others use some of them.
    own = F.least(F.lit(parts), F.ceil(F.col("n") / session.TASK_ROWS))
    needed = lambda end, i: (end < F.col("last")) & (F.floor((i + 1) * own / parts) > F.floor(i * own / parts))
    ends = (
        events.join(F.broadcast(busy.select(F.col("_key").alias(key))), key)
        .groupBy(key)
        .agg(
            F.percentile_approx(at, [n / parts for n in range(1, parts)]).alias("ends"),
            F.max(at).alias("last"),
            F.count("*").alias("n"),
        )
        .select(key, F.array_distinct(F.filter("ends", needed)).alias("ends"))
        .checkpoint()
    )
    before = F.size(F.filter("ends", lambda end: end < F.col(at)))
    sliced = F.col("ends").isNotNull()
    columns = {"slice": F.when(sliced, before).otherwise(0), "left": F.when(sliced, F.size("ends") - before).otherwise(0)}
    return events.join(F.broadcast(ends), key, "left").withColumns(columns).drop("ends")
