"""Filtering captured URLs by lists as they were when each page was fetched.

List entries come as dated additions and removals. They become intervals
during which an entry holds, and each capture is joined with the entries of
its own time: a page fetched before its site was listed, or after it was taken
off, is not blocked. Intervals are cut at fixed periods, so the join has the
period in its key: a busy site's captures spread over many tasks, and each
capture meets only the entries of its period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 32

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"
_ENTRY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def _labels(address: Column, pattern: str) -> Column:
    """Parts of the host, lower case and without the root's dot."""
    return F.split(F.regexp_replace(F.lower(F.regexp_extract(address, pattern, 1)), r"\.+$", ""), r"\.")


def _segments(address: Column, pattern: str) -> Column:
    return F.filter(F.split(F.regexp_extract(address, pattern, 2), "/"), lambda s: s != "")


def _key(labels: Column, segments: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(segments, "/"))


def _covering_keys(url: Column, most_labels: int, most_segments: int) -> Column:
    """Keys of all entries that could cover a URL: its host and the hosts above, with each start of its path."""
    labels, segments = _labels(url, _URL), _segments(url, _URL)
    hosts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(most_segments)))
    return F.flatten(
        F.transform(hosts, lambda h: F.transform(depths, lambda d: _key(F.slice(labels, -h, h), F.slice(segments, 1, d))))
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes of entries into the intervals during which they hold.

    ``entries`` has ``list``, ``entry``, ``action`` (add or remove) and ``at``.
    Each addition holds until the entry's next change in its list; at equal
    times a removal counts last. Rows with a null are left out.
    """
    changes = entries.select("list", "entry", "action", "at").dropna().where(F.col("action").isin("add", "remove")).distinct()
    order = Window.partitionBy("list", "entry").orderBy("at", "action")
    return (
        changes.withColumn("until", F.lead("at").over(order))
        .where("action = 'add' and (until is null or until > at)")
        .select("list", "entry", F.col("at").alias("since"), "until")
    )


def filter_captures(
    captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at", period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Say for each captured URL whether an entry active at its fetch time blocks it.

    An entry is a host, which covers the hosts below it too, optionally with
    the start of a path, in whole segments. Returns all columns of
    ``captures`` in a struct ``capture``, and ``blocked``, ``list``, ``entry``
    and ``since`` of the most specific active entry (the longest, then by
    entry, list and date), null if none. Captures with a null or unreadable
    URL, or a null time, are not blocked. Repeated captures stay.
    """
    intervals = validity_intervals(entries)
    labels, segments = _labels(F.col("entry"), _ENTRY), _segments(F.col("entry"), _ENTRY)
    most_labels, most_segments = intervals.select(F.max(F.size(labels)), F.max(F.size(segments))).first()
    latest = captures.agg(F.max(time_column)).first()[0]
    period = lambda at: F.floor(F.unix_timestamp(at) / (period_days * 86400))
    end = F.coalesce(F.least("until", F.greatest(F.lit(latest), F.col("since"))), F.col("since"))
    active = intervals.select(
        _key(labels, segments).alias("key"), "*", F.explode(F.sequence(period(F.col("since")), period(end))).alias("period")
    )
    asked = captures.select(F.col(url_column).alias("url"), F.col(time_column).alias("time")).dropna().distinct()
    # A site's pages share few keys, each looked up in the period of the capture.
    found = (
        asked.select("*", F.explode(_covering_keys(F.col("url"), most_labels or 1, most_segments or 0)).alias("key"))
        .withColumn("period", period(F.col("time")))
        .join(active, ["key", "period"])
        .where("since <= time and (until is null or time < until)")
        .groupBy("url", "time")
        .agg(F.min(F.struct(-F.length("key"), "entry", "list", "since")).alias("best"))
    )
    rows = captures.select(F.struct("*").alias("capture"))
    return rows.join(
        found, (F.col("capture")[url_column] == F.col("url")) & (F.col("capture")[time_column] == F.col("time")), "left"
    ).select("capture", F.col("best").isNotNull().alias("blocked"), "best.list", "best.entry", "best.since")
