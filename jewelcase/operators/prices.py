"""Price changes: the per-CD replay of a request feed, and feed reports.

A request sets a CD's lowest new price. One step, for current new price p,
used price u and requested price q (all in cents):

* ``rejected`` (nothing changes) when q is null, negative or above 9999.99;
  when q differs from p and p is 0 (the rescale would divide by zero); or
  when the rescaled used price does not fit DECIMAL(6,2);
* ``unchanged`` when q equals p (the rescale does not fire);
* otherwise ``updated``: the new price becomes q and the used price
  ``u * q / p`` truncated toward zero to the cent. A null u stays null; a
  null p takes q and keeps u.

Requests for an ASIN not in the catalog are ``not_found``.

Each step sees the result of the one before, so a CD's requests must be
applied in order; keeping only the last one is wrong. The replay is one
shuffle: CD rows and requests are unioned, hash-partitioned by CD key and
sorted within partitions (CD rows first, then requests by time and id), and
each partition streams through :func:`_fold_partition` in Arrow batches.
Memory per task is one batch plus the state of the current CD, whatever
the number of requests a CD receives. Copies of a request (equal ids) sort
next to each other and are applied once.

A CD with a large share of all requests would make one task long. Once its new
price is 0 nothing changes any more, so :func:`split_settled` judges its later
requests by themselves, and only the earlier ones go through the ordered replay.
If these are still many, they are cut into slices of time that are replayed side by
side. What the CD is like when a slice begins is found first, by one task that goes
through nothing but the requested prices, see :func:`_carried`.
"""

from __future__ import annotations

from itertools import groupby
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jewelcase.functions.keys import asin_key
from jewelcase.functions.money import divide_cents, from_cents, to_cents
from jewelcase.operators import slices
from jewelcase.schema import MAX_PRICE_CENTS
from jewelcase.session import shared_root, tasks_for

UPDATED = "updated"
UNCHANGED = "unchanged"
REJECTED = "rejected"
NOT_FOUND = "not_found"
DELETED = "deleted"
STATUSES = [UPDATED, UNCHANGED, REJECTED, NOT_FOUND]

#: A CD with a larger share of all requests is busy; there are fewer than 10,000 such CDs.
BUSY_SHARE = 1e-4

# Event kinds, in the order they sort within one CD key.
_CD, _EVENT = 0, 1
_PRICE, _DELETE = "price", "delete"


def _rescale(u: int, q: int, p: int, half_up: bool) -> int:
    """``u * q / p`` in whole cents, truncated toward zero or rounded half up."""
    product = u * q
    magnitude, rest = divmod(abs(product), abs(p))
    if half_up and rest * 2 >= abs(p):
        magnitude += 1
    return -magnitude if (product < 0) != (p < 0) else magnitude


def price_step(
    p: int | None, u: int | None, q: int | None, half_up: bool = False
) -> tuple[str, int | None, int | None]:
    """One request applied to (new p, used u); returns (status, new, used)."""
    if q is None or q < 0 or q > MAX_PRICE_CENTS:
        return REJECTED, p, u
    if p is not None and q == p:
        return UNCHANGED, p, u
    if p is None:
        return UPDATED, q, u
    if p == 0:
        return REJECTED, p, u
    if u is None:
        return UPDATED, q, None
    rescaled = _rescale(u, q, p, half_up)
    if abs(rescaled) > MAX_PRICE_CENTS:
        return REJECTED, p, u
    return UPDATED, q, rescaled


def price_step_columns(p: Column, u: Column, q: Column, rounding: str = "truncate") -> tuple[Column, Column, Column]:
    """:func:`price_step` as Spark column expressions (status, new, used)."""
    rescaled = divide_cents(u * q, p, rounding)
    status = (
        F.when(q.isNull() | (q < 0) | (q > MAX_PRICE_CENTS), F.lit(REJECTED))
        .when(p.isNotNull() & (q == p), F.lit(UNCHANGED))
        .when(p.isNull(), F.lit(UPDATED))
        .when(p == 0, F.lit(REJECTED))
        .when(u.isNull(), F.lit(UPDATED))
        .when(F.abs(rescaled) > MAX_PRICE_CENTS, F.lit(REJECTED))
        .otherwise(F.lit(UPDATED))
    )
    updated = status == F.lit(UPDATED)
    new = F.when(updated, q).otherwise(p)
    used = F.when(updated & p.isNotNull() & u.isNotNull(), rescaled).otherwise(u)
    return status, new, used


def distinct_requests(feed: DataFrame, *columns: str) -> DataFrame:
    """The given columns (or all) of each request; rows sharing an id are copies, equal in all columns."""
    return (feed.select("request_id", *columns) if columns else feed).distinct()


_FOLD_OUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("used_cents", T.LongType()),
        T.StructField("new_cents", T.LongType()),
    ]
)
_FOLD_ARROW = pa.schema(
    [
        ("kind", pa.string()),
        ("request_id", pa.int64()),
        ("asin", pa.string()),
        ("artist", pa.string()),
        ("label", pa.string()),
        ("title", pa.string()),
        ("status", pa.string()),
        ("used_cents", pa.int64()),
        ("new_cents", pa.int64()),
    ]
)


def _fold_partition(batches: Iterator[pa.RecordBatch], half_up: bool = False) -> Iterator[pa.RecordBatch]:
    """Apply sorted events to their CDs; emit audit rows and final CD rows.

    A slice that others follow (``left``) emits no CD rows, as the next one goes on from there.
    """
    names = [f.name for f in _FOLD_OUT.fields]
    key, left = object(), 0
    states: list[list] = []
    last_event = None

    def flush(out):
        for s in states if not left else []:
            out["kind"].append("cd")
            out["request_id"].append(None)
            out["asin"].append(s[0])
            out["artist"].append(s[1])
            out["label"].append(s[2])
            out["title"].append(s[3])
            out["status"].append(None)
            out["used_cents"].append(s[4])
            out["new_cents"].append(s[5])

    for batch in batches:
        cols = batch.to_pydict()
        out = {n: [] for n in names}
        rows = zip(
            cols["_key"], cols["_kind"], cols["_event"], cols["request_id"], cols["asin"],
            cols["artist"], cols["label"], cols["title"], cols["used_cents"], cols["new_cents"],
            cols["q_cents"], cols["slice"], cols["left"],
        )
        for k, kind, event, rid, asin, artist, label, title, used, new, q, part, following in rows:
            if (k, part) != key:
                flush(out)
                key, states, last_event = (k, part), [], None
            left = following
            if kind == _CD:
                states.append([asin, artist, label, title, used, new])
                continue
            if (event, rid) == last_event:
                continue
            last_event = (event, rid)
            if not states:
                status, new_out, used_out = NOT_FOUND, None, None
            elif event == _DELETE:
                status, new_out, used_out = DELETED, None, None
                states = []
            else:
                status = None
                for s in states:
                    st, s[5], s[4] = price_step(s[5], s[4], q, half_up)
                    if status is None:
                        status, new_out, used_out = st, s[5], s[4]
            out["kind"].append("request")
            out["request_id"].append(rid)
            out["asin"].append(asin)
            out["artist"].append(None)
            out["label"].append(None)
            out["title"].append(None)
            out["status"].append(status)
            out["used_cents"].append(used_out)
            out["new_cents"].append(new_out)
        yield pa.RecordBatch.from_pydict(out, schema=_FOLD_ARROW)
    out = {n: [] for n in names}
    flush(out)
    yield pa.RecordBatch.from_pydict(out, schema=_FOLD_ARROW)


_ASKED = T.StructType(
    [
        T.StructField("_key", T.StringType()),
        T.StructField("slice", T.IntegerType()),
        T.StructField("nth", T.IntegerType()),
        T.StructField("asked", T.ArrayType(T.IntegerType())),
    ]
)
# Stands for a delete among requested prices.
_GONE = -1


def _asked(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The prices requested in each slice, in order, many in one row.

    Prices that can't be stored are left out, and those equal to the one before, as they change nothing.
    """
    last = None
    for nth, batch in enumerate(batches):
        found: dict[tuple, list[int]] = {}
        for key, part, event, q in zip(*(batch.column(c).to_pylist() for c in ("_key", "slice", "_event", "q_cents"))):
            asked = found.setdefault((key, part), [])
            if event == _DELETE:
                q = _GONE
            elif q is None or not 0 <= q <= MAX_PRICE_CENTS:
                continue
            if (key, part, q) != last:
                asked.append(q)
                last = key, part, q
        rows = [{"_key": key, "slice": part, "nth": nth, "asked": asked} for (key, part), asked in found.items()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _carried(batches: Iterator[pa.RecordBatch], half_up: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The CDs with which each slice but the first begins, from stored CDs followed by their requested prices."""
    # Row by row, as a row can hold thousands of prices.
    rows = ({c: batch.column(c)[i].as_py() for c in batch.schema.names} for batch in batches for i in range(batch.num_rows))
    for _, of_key in groupby(rows, key=lambda row: row["_key"]):
        cds: list[dict] = []
        for part, packed in groupby(of_key, key=lambda row: row["slice"]):
            for row in packed:
                if row["asked"] is None:
                    cds.append(row)
                for q in row["asked"] or []:
                    if q == _GONE:
                        cds = []
                    for cd in cds:
                        _, cd["new_cents"], cd["used_cents"] = price_step(cd["new_cents"], cd["used_cents"], q, half_up)
            if part is not None:
                carried = [{name: cd.get(name) for name in schema.names} | {"slice": part + 1} for cd in cds]
                yield pa.RecordBatch.from_pylist(carried, schema)


def fold_events(
    cd: DataFrame,
    events: DataFrame,
    partitions: int | None = None,
    rounding: str = "truncate",
    busy: DataFrame | None = None,
) -> DataFrame:
    """Apply ordered price and delete events to CDs, in one shuffle.

    ``events`` has ``_event`` ('price' or 'delete'), ``request_id``,
    ``asin``, ``_at`` (the ordering time) and ``q_cents``. Returns the fold
    output: ``kind = 'request'`` rows (one per distinct event, with status
    and the CD's prices after it) and ``kind = 'cd'`` rows (every remaining
    CD with its final prices). ``rounding='half_up'`` rounds the rescaled
    used price instead of truncating it. The events of ``busy`` CDs, given by
    their number of events, are replayed in slices of time.
    """
    events = events.withColumn("_key", asin_key("asin"))
    events = slices.uncut(events) if busy is None else slices.cut(events, busy, "_key", "_at")
    cd_rows = cd.select(
        asin_key("asin").alias("_key"),
        F.lit(_CD).alias("_kind"),
        F.lit(None).cast("string").alias("_event"),
        F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("bigint").alias("request_id"),
        "asin",
        "artist",
        "label",
        "title",
        to_cents("low_used_price").alias("used_cents"),
        to_cents("low_new_price").alias("new_cents"),
        F.lit(None).cast("bigint").alias("q_cents"),
        F.lit(0).alias("slice"),
        F.lit(0).alias("left"),
    )
    event_rows = events.select(
        "_key",
        F.lit(_EVENT).alias("_kind"),
        "_event",
        "_at",
        "request_id",
        "asin",
        F.lit(None).cast("string").alias("artist"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("bigint").alias("used_cents"),
        F.lit(None).cast("bigint").alias("new_cents"),
        "q_cents",
        "slice",
        "left",
    )
    half_up = rounding == "half_up"

    def in_order(rows: DataFrame) -> DataFrame:
        spread = rows.repartition(partitions, "_key", "slice") if partitions else rows.repartition("_key", "slice")
        return spread.sortWithinPartitions("_key", "slice", "_kind", "_at", "request_id", "_event", "asin")

    both = cd_rows.unionByName(event_rows)
    if busy is not None:
        asked, rows = to_arrow_schema(_ASKED), to_arrow_schema(both.schema)
        packed = in_order(event_rows.where(F.col("left") > 0)).mapInArrow(lambda batches: _asked(batches, asked), _ASKED)
        first = cd_rows.join(F.broadcast(busy), "_key", "left_semi").withColumn("slice", F.lit(None).cast("int"))
        packed = first.unionByName(packed, allowMissingColumns=True).repartition("_key")
        packed = packed.sortWithinPartitions("_key", F.asc_nulls_first("slice"), "nth", "asin")
        both = both.unionByName(packed.mapInArrow(lambda batches: _carried(batches, half_up, rows), both.schema))
    return in_order(both).mapInArrow(lambda batches: _fold_partition(batches, half_up), _FOLD_OUT)


def events_per_cd(events: DataFrame) -> DataFrame:
    """How many events each ASIN has, written so that the events aren't read again for it."""
    shared_root(events.sparkSession)
    return events.groupBy(asin_key("asin").alias("_key")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()


def split_settled(
    cd: DataFrame, events: DataFrame, busy_share: float = BUSY_SHARE, per_cd: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The events that must apply in order, and the outcome of all others.

    An event needs no order if its ASIN is null, or if its CD is busy and is not
    in the catalog, was deleted before, or had a new price of 0 before: then it
    finds no CD, or the price stays 0 and the used price stays as it is. The
    outcomes have the columns of :func:`fold_events`. Only the few busy CDs are
    looked at, so they are broadcast and the events are not shuffled for it.
    ``per_cd`` is the number of events of each ASIN, if it is known.
    """
    keyed = events.withColumn("_key", asin_key("asin"))
    order = F.struct("_at", "request_id", "_event")
    price, q = F.col("_event") == _PRICE, F.col("q_cents")
    p, u = F.col("_stored.p"), F.col("_stored.u")
    # Small tables of keys are written where they are used more than once, so that the events aren't read again for them.
    requests = events_per_cd(events) if per_cd is None else per_cd
    total = requests.agg(F.sum("_n")).scalar()
    busy = requests.where(F.col("_n") > total * busy_share).select("_key")
    new, used = to_cents("low_new_price"), to_cents("low_used_price")
    stored = (
        cd.withColumn("_key", asin_key("asin"))
        .join(F.broadcast(busy), "_key", "left_semi")
        .groupBy("_key")
        .agg(
            F.min_by(F.struct(new.alias("p"), used.alias("u")), "asin").alias("_stored"),
            F.every(F.coalesce(new == 0, F.lit(False))).alias("_zero_before"),
        )
    )
    busy = busy.join(stored, "_key", "left").withColumn("_busy", F.lit(True)).checkpoint()
    valid = price & q.between(0, MAX_PRICE_CENTS)
    turns = (
        keyed.join(F.broadcast(busy), "_key")
        .where(~price | (q == 0) | (p.isNull() & valid))
        .groupBy("_key")
        .agg(
            F.min(F.when(price & (q == 0), order)).alias("_zero"),
            F.min(F.when(valid, order)).alias("_first"),
            F.min(F.when(~price, order)).alias("_deleted"),
        )
    )
    busy = busy.join(turns, "_key", "left").checkpoint()
    marked = keyed.join(F.broadcast(busy), "_key", "left")
    no_cd = F.col("_busy") & (F.col("_stored").isNull() | (order > F.col("_deleted")))
    no_cd = F.col("_key").isNull() | F.coalesce(no_cd, F.lit(False))
    fixed = price & F.coalesce(F.col("_zero_before") | (order > F.col("_zero")), F.lit(False))
    # A CD without a new price, or with 0, keeps its used price when 0 is requested.
    kept = (p == 0) | (p.isNull() & (F.col("_first") == F.col("_zero")))
    used_then = F.when(kept, u).when(u.isNotNull(), F.lit(0).cast("bigint"))
    nothing = F.lit(None).cast("string")
    settled = marked.where(no_cd | fixed).select(
        F.lit("request").alias("kind"),
        "request_id",
        "asin",
        nothing.alias("artist"),
        nothing.alias("label"),
        nothing.alias("title"),
        F.when(no_cd, F.lit(NOT_FOUND)).when(q == 0, F.lit(UNCHANGED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(~no_cd, used_then).alias("used_cents"),
        F.when(~no_cd, F.lit(0).cast("bigint")).alias("new_cents"),
    )
    return marked.where(~(no_cd | fixed)).select(*events.columns), settled.distinct()


def replay_events(cd: DataFrame, events: DataFrame, rounding: str = "truncate") -> DataFrame:
    """:func:`fold_events`, with the events that need no order judged apart from it."""
    per_cd = events_per_cd(events)
    ordered, settled = split_settled(cd, events, per_cd=per_cd)
    rows = cd.count() + (per_cd.agg(F.sum("_n")).first()[0] or 0)
    busy = slices.busy(per_cd)
    return fold_events(cd, ordered, tasks_for(cd.sparkSession, rows), rounding, busy).unionByName(settled)


def price_events(feed: DataFrame, order_column: str = "requested_at") -> DataFrame:
    """Price requests as fold events, ordered by ``order_column`` then id."""
    return feed.select(
        F.lit(_PRICE).alias("_event"),
        F.col(order_column).alias("_at"),
        "request_id",
        "asin",
        to_cents("new_price").alias("q_cents"),
    )


def delete_events(requests: DataFrame) -> DataFrame:
    """Delete requests as fold events, ordered by request time then id."""
    return requests.select(
        F.lit(_DELETE).alias("_event"),
        F.col("requested_at").alias("_at"),
        "request_id",
        "asin",
        F.lit(None).cast("bigint").alias("q_cents"),
    )


def update_prices(catalog, feed: DataFrame, order_column: str = "requested_at", rounding: str = "truncate"):
    """Apply a price feed to a catalog; return (new catalog, request audit).

    Both results come from one fold; persist it, or write it once as the
    catalog store does, before reading both at scale.
    """
    folded = replay_events(catalog.cd, price_events(feed, order_column), rounding=rounding)
    return catalog.replace(cd=folded_cd(folded)), folded_audit(folded)


def folded_cd(folded: DataFrame) -> DataFrame:
    """The CD table after the fold (six catalog columns)."""
    return folded.where(F.col("kind") == "cd").select(
        "asin",
        "artist",
        "label",
        "title",
        from_cents("used_cents").alias("low_used_price"),
        from_cents("new_cents").alias("low_new_price"),
    )


def folded_audit(folded: DataFrame) -> DataFrame:
    """One row per distinct request: status and the CD's prices after it."""
    return folded.where(F.col("kind") == "request").select(
        "request_id",
        "asin",
        "status",
        from_cents("new_cents").alias("new_price"),
        from_cents("used_cents").alias("used_price"),
    )


def status_counts(audit: DataFrame) -> DataFrame:
    """Requests per status, every status listed even when zero."""
    spark = audit.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = audit.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def preview_requests(cd: DataFrame, feed: DataFrame) -> DataFrame:
    """Each distinct request taken alone against the stored prices.

    No ordering is involved, so this is a plain join of requests with CDs;
    the step runs as JVM column expressions.
    """
    stored = cd.select(
        asin_key("asin").alias("_key"),
        to_cents("low_new_price").alias("_p"),
        to_cents("low_used_price").alias("_u"),
        F.lit(True).alias("_found"),
    )
    joined = (
        distinct_requests(feed, "asin", "new_price")
        .withColumn("_key", asin_key("asin"))
        .withColumn("_q", to_cents("new_price"))
        .join(stored, "_key", "left")
    )
    status, new, used = price_step_columns(F.col("_p"), F.col("_u"), F.col("_q"))
    found = F.col("_found").isNotNull()
    return joined.select(
        "request_id",
        "asin",
        F.when(found, status).otherwise(F.lit(NOT_FOUND)).alias("status"),
        from_cents(F.when(found, new)).alias("new_price"),
        from_cents(F.when(found, used)).alias("used_price"),
    )


def valid_price(col: Column) -> Column:
    """A requested price the catalog can store: present, 0 .. 9999.99."""
    return col.isNotNull() & (col >= 0) & (col <= F.lit(MAX_PRICE_CENTS) / 100)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_requests(feed: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Requests that arrived more than ``threshold_seconds`` after being made."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (
        distinct_requests(
            feed.where(delay_us > F.lit(threshold_seconds * 1_000_000)), "asin", "requested_at", "received_at"
        )
        .select(
            "request_id",
            "asin",
            "requested_at",
            "received_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def daily_request_counts(feed: DataFrame) -> DataFrame:
    """Distinct requests and valid ones per (ASIN as sent, UTC request day).

    Grouping by (asin, day, request_id) first drops copies and spreads a
    heavily requested CD over many tasks by request id; the second grouping
    then only adds up small partial counts.
    """
    per_request = feed.groupBy("asin", utc_day(F.col("requested_at")).alias("day"), "request_id").agg(
        F.max(valid_price(F.col("new_price")).cast("int")).alias("_valid")
    )
    return per_request.groupBy("asin", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_valid").cast("bigint").alias("valid")
    )


def approx_distinct_cds_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ASINs (as sent) among each UTC day's requests.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    pass and a shuffle of one small sketch per day per partition.
    """
    return feed.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.approx_count_distinct("asin", rsd).alias("cds")
    )


def top_repriced(cd: DataFrame, feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` CDs with most valid requests, ties at the cut kept.

    Counting groups by (key, request_id) first, which drops copies and
    spreads a hot CD over many tasks; the per-CD counts then take part in a
    distributed top-k to find the cut, and only CDs at or above it are
    ranked. Rank is 1 + the number of CDs with strictly more requests.
    """
    valid = feed.where(valid_price(F.col("new_price")))
    per_request = valid.groupBy(asin_key("asin").alias("_key"), "request_id").agg(F.count(F.lit(1)).alias("_n"))
    per_cd = per_request.groupBy("_key").agg(F.count(F.lit(1)).alias("requests"))
    cds = cd.select("asin", "artist", "title", asin_key("asin").alias("_key"))
    counted = cds.join(per_cd, "_key", "inner").drop("_key")
    # The k-th largest count, from a distributed top-k, as a scalar subquery.
    cut = counted.orderBy(F.col("requests").desc()).limit(k).agg(F.min("requests")).scalar()
    kept = counted.where(F.col("requests") >= cut)
    # Distinct counts at or above the cut number at most k, so ranking them in
    # one window touches at most k rows.
    above = Window.orderBy(F.col("requests").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        kept.groupBy("requests")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("requests", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    )
    return kept.join(F.broadcast(ranks), "requests").select("asin", "artist", "title", "requests", "rank")


def frozen_prices(cd: DataFrame, feed: DataFrame) -> DataFrame:
    """CDs whose new price is 0 for good, and the price they should have by now.

    A CD with a new price takes the first request for 0 whatever came before, and
    no other price after it, so no replay is needed. ``request_id`` and
    ``frozen_at`` name that request; both are null if the CD was stored with 0.
    ``lost`` counts the later requests for a price that could have been stored,
    ``wanted_price`` is what the last of them asked for.
    """
    order = F.struct("requested_at", "request_id")
    keyed = feed.withColumn("_key", asin_key("asin"))
    zero = keyed.where(F.col("new_price") == 0).groupBy("_key").agg(F.min(order).alias("_zero"))
    stored_zero = F.coalesce(F.col("low_new_price") == 0, F.lit(False))
    frozen = (
        cd.select("asin", asin_key("asin").alias("_key"), stored_zero.alias("_stored"))
        .join(zero, "_key", "left")
        .where(F.col("_stored") | F.col("_zero").isNotNull())
        .withColumn("_zero", F.when(~F.col("_stored"), F.col("_zero")))
    )
    wanted = keyed.where(valid_price(F.col("new_price")) & (F.col("new_price") > 0)).select("_key", order.alias("_order"), "new_price")
    later = F.col("_zero").isNull() | (F.col("_order") > F.col("_zero"))
    # Requests stream past a hash table of the frozen CDs, so those of a busy CD aren't sorted for the join.
    # Copies of a request are equal, so grouping by it first drops them; dealing by it spreads a busy CD.
    lost = (
        wanted.join(frozen.select("_key", "_zero").hint("shuffle_hash"), "_key").where(later)
        .repartition(tasks_for(feed.sparkSession, feed.count()), "_key", "_order")
        .groupBy("_key", "_order").agg(F.min("new_price").alias("new_price"))
        .groupBy("_key").agg(F.count("*").alias("lost"), F.max_by("new_price", "_order").alias("wanted_price"))
    )
    return frozen.join(lost, "_key", "left").select(
        "asin",
        F.col("_zero.request_id").alias("request_id"),
        F.col("_zero.requested_at").alias("frozen_at"),
        F.coalesce("lost", F.lit(0)).alias("lost"),
        F.col("wanted_price").cast("decimal(6,2)").alias("wanted_price"),
    )
