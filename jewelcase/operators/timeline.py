"""Everything that arrived, applied to the catalog in time order.

Items of pages, price requests and delete requests meet in one ordered replay
per ASIN, on top of the stored CD. An item is loaded if it keeps every rule of
its own and no CD has its ASIN at that moment, so a deleted CD can return. Price
requests follow :func:`jewelcase.operators.prices.price_step`. Pages apply at the
time they were fetched, by page id and position; requests at the time they were
made, by request id; at equal times pages go first.

The replay is one shuffle by ASIN. Every partition is sorted and streamed, so a
task holds one batch and the state of one CD. The events of a busy ASIN are cut into
slices of time that are replayed side by side. What its CD is like when a slice begins
is found first, from the few events of the slices before that can matter for it, see
:func:`_lasting`. The replay gives, in one pass,

* ``outcome`` rows: what became of every item and request;
* ``cd`` rows: the CDs at the end, with the item each was loaded from, if any;
* ``period`` rows: every state a CD had, and from when until when it had it.

An item's discs and tracks don't take part; they are looked up by the item that
a remaining CD was loaded from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jewelcase import session
from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.functions.money import from_cents, price_stats_columns, to_cents
from jewelcase.operators import prices, slices
from jewelcase.operators.refresh import replace_cds
from jewelcase.schema import MAX_PRICE_CENTS

CD, PERIOD, OUTCOME = "cd", "period", "outcome"
ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"

def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_TEXT, _LONG, _INT = T.StringType(), T.LongType(), T.IntegerType()
_VALUES = dict(asin=_TEXT, artist=_TEXT, label=_TEXT, title=_TEXT, low_used_price=_LONG, low_new_price=_LONG)
# `source` is the kind of event; `id` is a page's or a request's, `position` an item's.
_SOURCE = dict(source=_TEXT, id=_LONG, position=_INT)
_EVENT = _columns(at=_LONG, rank=_INT, **_SOURCE, **_VALUES)
# A slice of an ASIN's events, and how many of its slices follow.
_SLICE = dict(key=_TEXT, slice=_INT, left=_INT)
_SLICED = _columns(**_SLICE, at=_LONG, rank=_INT, **_SOURCE, **_VALUES)
_PACKED = _columns(**_SLICE, nth=_INT, events=T.BinaryType())
#: Events that are packed into one value.
PACKED_EVENTS = 20_000
_RESULT = _columns(kind=_TEXT, status=_TEXT, **_SOURCE, valid_from=_LONG, valid_to=_LONG, **_VALUES)
_RANK = {"stored": 0, "item": 1, "delete": 2, "price": 2}


def _events(rows: DataFrame, source: str, at: Column, id_: Column, position: Column, **values: Column) -> DataFrame:
    """Rows in the shape of an event; values not given are null."""
    given = {name: values.get(name, F.lit(None)) for name in ("artist", "label", "title", "low_used_price", "low_new_price")}
    columns = [at.alias("at"), F.lit(_RANK[source]).alias("rank"), F.lit(source).alias("source"), id_.alias("id"), position.alias("position")]
    return rows.select(*columns, "asin", *[c.alias(n) for n, c in given.items()]).to(_EVENT)


def all_events(cd: DataFrame, valid_items: DataFrame, feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored CDs and everything that can change them."""
    none, texts = F.lit(None), {c: F.col(c) for c in ("artist", "label", "title")}
    money = {c: to_cents(c) for c in ("low_used_price", "low_new_price")}
    asked = F.unix_micros("requested_at")
    return (
        _events(cd, "stored", none, none, none, **texts, **money)
        .union(
            _events(
                valid_items, "item", F.unix_micros("fetched_at"), F.col("page_id"), F.col("position"),
                **texts, low_used_price=F.col("used_cents"), low_new_price=F.col("new_cents"),
            )
        )
        .union(_events(feed, "price", asked, F.col("request_id"), none, low_new_price=to_cents("new_price")))
        .union(_events(requests, "delete", asked, F.col("request_id"), none))
    )


class _Replay:
    """The CDs of one ASIN while its events apply; results are collected as rows."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.start(None, None, 0)

    def start(self, key: str | None, part: int | None, left: int) -> None:
        self.key, self.slice, self.left = key, part, left
        self.at, self.last = None, None
        # Values and source (kind, id, position) of each CD, by ASIN as stored.
        self.now: dict[str, tuple[list, tuple]] = {}
        self.lasting: dict[str, tuple[list, int | None]] = {}

    def settle(self) -> None:
        """All events of a moment have applied: end the periods of states that changed in it."""
        for asin in [*self.lasting]:
            values, since = self.lasting[asin]
            if asin not in self.now or self.now[asin][0] != values:
                self.rows.append((PERIOD, None, None, None, None, since, self.at, asin, *values))
                del self.lasting[asin]
        for asin, (values, _) in self.now.items():
            if asin not in self.lasting:
                self.lasting[asin] = ([*values], self.at)

    def finish(self) -> None:
        self.settle()
        if self.left:
            return  # the next slice goes on from here
        for asin, (values, since) in self.lasting.items():
            self.rows.append((PERIOD, None, None, None, None, since, None, asin, *values))
        for asin, (values, source) in self.now.items():
            self.rows.append((CD, None, *source, None, None, asin, *values))

    def carried(self) -> list[tuple]:
        """The CDs at the end of a slice as stored CDs of the next one, from the time they got their values."""
        self.settle()
        following = self.key, self.slice + 1, self.left - 1
        return [
            (*following, since, _RANK["stored"], "stored", *self.now[asin][1][1:], asin, *values)
            for asin, (values, since) in self.lasting.items()
        ]

    def apply(self, key, part, left, at, source, id_, position, asin, *values) -> None:
        if key != self.key or part != self.slice:
            self.finish()
            self.start(key, part, left)
        if at != self.at:
            self.settle()
            self.at = at
        if source == "stored":
            # One carried over from an earlier slice may have come from an item.
            self.now[asin] = [*values], (source if id_ is None else "item", id_, position)
            return
        if (source, id_, position) == self.last:
            return
        self.last = source, id_, position
        if source == "item":
            status = REJECTED if self.now else ACCEPTED
            if not self.now:
                self.now[key] = [*values], (source, id_, position)
        elif not self.now or asin is None:
            status = prices.NOT_FOUND
        elif source == "delete":
            status, self.now = prices.DELETED, {}
        else:
            status = None
            for state, _ in self.now.values():
                outcome, state[4], state[3] = prices.price_step(state[4], state[3], values[4])
                status = status or outcome
        after = next(iter(self.now.values()))[0][3:] if self.now and source == "price" else (None, None)
        self.rows.append((OUTCOME, status, source, id_, position, None, None, asin, None, None, None, *after))


_APPLIED = [name for name in _SLICED.names if name != "rank"]


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)


def _rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _replayed(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    replay = _Replay()

    def taken() -> pa.RecordBatch:
        rows, replay.rows = replay.rows, []
        return _record_batch(rows, schema)

    for batch in batches:
        for event in _rows(batch, _APPLIED):
            replay.apply(*event)
        yield taken()
    replay.finish()
    yield taken()


def _lasting(events: Iterable[tuple]) -> list[tuple]:
    """The events of a slice that can matter for the CD at its end.

    A delete makes all before it irrelevant. Of the items after it, only the first can
    load. A price that can't be stored changes nothing, nor does any price after 0.
    """
    kept, item, zero = [], False, False
    for event in events:
        source, price = event[_SLICED.names.index("source")], event[-1]
        if source == "delete":
            kept, item, zero = [event], False, False
        elif source == "item":
            if not item:
                kept.append(event)
                item, zero = True, False
        elif source == "stored":
            kept.append(event)
        elif not zero and price is not None and 0 <= price <= MAX_PRICE_CENTS:
            kept.append(event)
            zero = price == 0
    return kept


def _pack(batches: Iterable[pa.RecordBatch], event: pa.Schema, packed: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The lasting events of each slice, many in one compressed value."""
    events = (row for batch in batches for row in _rows(batch, _SLICED.names))
    for part, rows in groupby(events, key=lambda row: row[:3]):
        kept = _lasting(rows)
        for nth, start in enumerate(range(0, max(1, len(kept)), PACKED_EVENTS)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, event, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(_record_batch(kept[start : start + PACKED_EVENTS], event))
            yield _record_batch([(*part, nth, sink.getvalue().to_pybytes())], packed)


def _carry(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The CDs with which each slice but the first begins, from packed slices in order."""
    packed = (row for batch in batches for row in _rows(batch, _PACKED.names))
    for key, parts in groupby(packed, key=lambda row: row[0]):
        replay = _Replay()
        replay.start(key, 0, 0)
        for (part, left), values in groupby(parts, key=lambda row: row[1:3]):
            for *_, events in values:
                for batch in pa.ipc.open_stream(events):
                    for _, _, _, *event in _rows(batch, _APPLIED):
                        replay.apply(key, replay.slice, left, *event)
                replay.rows.clear()
            replay.slice, replay.left = part, left
            yield _record_batch(replay.carried(), schema)


def _sliced(events: DataFrame) -> tuple[DataFrame, int]:
    """Events with their slice, and to how many tasks to deal them."""
    spark = events.sparkSession
    per_cd = prices.events_per_cd(events)
    tasks = session.tasks_for(spark, per_cd.agg(F.sum("_n")).first()[0] or 0)
    keyed, busy = events.withColumn("key", asin_key("asin")), slices.busy(per_cd)
    cut = slices.uncut(keyed) if busy is None else slices.cut(keyed, busy, "key", "at")
    return cut.select(*_SLICED.names), tasks


def replay(cd: DataFrame, valid_items: DataFrame, feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply all events; see the module for the rows it gives.

    ``valid_items`` has the fields of usable items that break no rule of their
    own, each once. Copies of a request are next to each other in the replay and
    count once. A request with a null ASIN finds no CD.
    """
    events, tasks = _sliced(all_events(cd, valid_items, feed, requests))
    # Requests without an ASIN all have the key null; their ids spread them.
    spread = F.when(F.col("key").isNull(), F.col("id"))
    in_order = lambda rows: rows.repartition(tasks, "key", "slice", spread).sortWithinPartitions(
        "key", "slice", F.asc_nulls_first("at"), "rank", "id", "position", "source"
    )
    event, packed, result = (to_arrow_schema(x) for x in (_SLICED, _PACKED, _RESULT))
    lasting = in_order(events.where(F.col("left") > 0)).mapInArrow(lambda batches: _pack(batches, event, packed), _PACKED)
    lasting = lasting.repartition("key").sortWithinPartitions("key", "slice", "nth")
    carried = lasting.mapInArrow(lambda batches: _carry(batches, event), _SLICED)
    return in_order(events.union(carried)).mapInArrow(lambda batches: _replayed(batches, result), _RESULT)


def remaining_cds(replayed: DataFrame) -> DataFrame:
    """The CDs at the end, with ``source``, ``id`` and ``position`` of the item they came from."""
    money = [from_cents(c).alias(c) for c in ("low_used_price", "low_new_price")]
    return replayed.where(F.col("kind") == CD).select("asin", "artist", "label", "title", *money, "source", "id", "position")


def resulting_catalog(stored: Catalog, replayed: DataFrame, fields: DataFrame) -> Catalog:
    """The three tables at the end.

    A CD that was there all along keeps its stored discs and tracks, a loaded one
    has those of its item. Discs and tracks that belonged to no CD stay unless a
    loaded CD has their ASIN now.
    """
    cds = remaining_cds(replayed)
    loaded = cds.where(F.col("source") == "item")
    kept = cds.where(F.col("source") == "stored").select(asin_key("asin").alias("_key"))
    gone = stored.cd.select(asin_key("asin").alias("_key")).join(kept, "_key", "left_anti")
    gone = gone.union(loaded.select(asin_key("asin").alias("_key"))).distinct()
    items = fields.join(loaded.select(F.col("id").alias("page_id"), "position"), ["page_id", "position"], "left_semi")
    return replace_cds(stored, gone, items).replace(cd=cds.drop("source", "id", "position"))


def outcomes(replayed: DataFrame, judged: DataFrame) -> DataFrame:
    """What became of every item and request.

    ``source`` is 'item', 'price' or 'delete'; ``id`` and ``position`` name the
    item or request. ``reasons`` are the rules that a rejected item breaks;
    prices are the CD's after a price request.
    """
    money = [from_cents(c).alias(c) for c in ("low_used_price", "low_new_price")]
    duplicate = (F.col("source") == "item") & (F.col("status") == REJECTED)
    applied = replayed.where(F.col("kind") == OUTCOME).select(
        "source", "id", "position", "asin", "status", F.when(duplicate, F.array(F.lit("duplicate_asin"))).alias("reasons"), *money
    )
    unfit = judged.where(~F.col("usable") | (F.size("reasons") > 0)).select(
        F.lit("item").alias("source"),
        F.col("page_id").alias("id"),
        "position",
        "asin",
        F.when(F.col("usable"), F.lit(REJECTED)).otherwise(F.lit(SKIPPED)).alias("status"),
        F.when(F.col("usable"), F.col("reasons")).alias("reasons"),
    )
    return applied.unionByName(unfit, allowMissingColumns=True)


def history(replayed: DataFrame) -> DataFrame:
    """Every state of every CD with its period of validity.

    ``valid_from`` is null for stored CDs, ``valid_to`` for states that last.
    A period is as long as the values stay the same, a deletion ends it, and
    states that were replaced at the moment they began are not listed.
    """
    money = [from_cents(c).alias(c) for c in ("low_used_price", "low_new_price")]
    bounds = [F.timestamp_micros(c).alias(c) for c in ("valid_from", "valid_to")]
    return replayed.where(F.col("kind") == PERIOD).select("asin", *bounds, "artist", "label", "title", *money)


def _month(at: Column) -> Column:
    """The first day of a timestamp's month in UTC."""
    return F.trunc(prices.utc_day(at), "month")


def monthly_stats(periods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Price statistics at the end of each month from that of ``first`` to that of ``last``.

    A state counts in a month if it was valid just before the next one began.
    States are spread over the months they last and aggregated where they are,
    so one row per month and partition is shuffled.
    """
    month = lambda day: F.trunc(F.lit(day), "month")
    begins = F.greatest(F.coalesce(_month(F.col("valid_from")), month(first)), month(first))
    ends = F.least(F.coalesce(F.add_months(_month(F.col("valid_to")), -1), month(last)), month(last))
    step = F.expr("interval 1 month")
    lasting = periods.select(
        "low_new_price", "low_used_price", F.explode(F.when(begins <= ends, F.sequence(begins, ends, step))).alias("month")
    )
    stats = lasting.groupBy("month").agg(F.count("*").alias("cds"), *price_stats_columns())
    months = periods.sparkSession.range(1).select(F.explode(F.sequence(month(first), month(last), step)).alias("month"))
    return months.join(stats, "month", "left").withColumn("cds", F.coalesce("cds", F.lit(0)))
