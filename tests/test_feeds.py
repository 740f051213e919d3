"""All feeds applied in time order, against a plain replay of every event, one after the other."""

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jewelcase import session
from jewelcase.operators import load, timeline
from jewelcase.operators.prices import price_step
from jewelcase.operators.stats import price_stats
from jewelcase.plans import feeds as jobs
from jewelcase.plans.pages import fields_of
from jewelcase.sources.tables import read_delete_requests, read_legacy_cd, read_legacy_disc, read_legacy_track, read_price_feed

cents = lambda x: None if x is None else int(x * 100)
money = lambda x: None if x is None else Decimal(x) / 100
micros = lambda c: F.unix_micros(c).alias("at")


@pytest.fixture(scope="module")
def events(spark, sf01):
    """(time, 0 for items, id, position, kind, data) of every event in the order they apply."""
    items = load.item_reasons(fields_of(spark, sf01)).where("usable and size(reasons) = 0")
    found = [(r["at"], 0, r.page_id, r.position, "item", r) for r in items.select("*", micros("fetched_at")).collect()]
    for kind, df in (("price", read_price_feed(spark, sf01)), ("delete", read_delete_requests(spark, sf01))):
        found += [(r["at"], 1, r.request_id, 0, kind, r) for r in df.distinct().select("*", micros("requested_at")).collect()]
    return sorted(found, key=lambda e: e[:5])


def replayed(spark, base, events, before=None):
    """The catalog after all events before a time: ASIN to artist, label, title, used and new cents, item."""
    catalog = {
        r.asin.rstrip(" "): [r.asin, r.artist, r.label, r.title, cents(r.low_used_price), cents(r.low_new_price), None]
        for r in read_legacy_cd(spark, base).collect()
    }
    for at, _, _, _, kind, r in events:
        if before is not None and at >= before:
            break
        key = None if r.asin is None else r.asin.rstrip(" ")
        if kind == "item" and key not in catalog:
            catalog[key] = [key, r.artist, r.label, r.title, r.used_cents, r.new_cents, r]
        elif kind == "delete":
            catalog.pop(key, None)
        elif kind == "price" and key in catalog:
            cd = catalog[key]
            _, cd[5], cd[4] = price_step(cd[5], cd[4], cents(r.new_price))
    return catalog


@pytest.fixture(scope="module")
def contents(spark, sf01):
    """The number of discs and the tracks in order of a stored CD, or of an item."""
    discs, tracks = Counter(), {}
    for r in read_legacy_disc(spark, sf01).collect():
        discs[r.cd_asin.rstrip(" ")] += 1
    for r in read_legacy_track(spark, sf01).collect():
        tracks.setdefault(r.cd_asin.rstrip(" "), []).append((r.disc_number, r.number, r.title))

    def of(key, item):
        listed = tracks.get(key, [])
        if item is not None:
            text = lambda t: re.sub("<[^>]*>", "", t.TrackText).replace("\ue001", "<")
            listed = [(int(d["_Number"]), int(t["_Number"]), text(t)) for d in item.discs for t in d.Track]
        order = sorted(listed, key=lambda t: (t[0], t[1], t[2] is not None, t[2] or ""))
        return discs[key] if item is None else len(item.discs), order

    return of


def test_catalog_from_all_feeds_equals_a_plain_replay(spark, sf01, events, contents):
    want = {
        asin: (artist, label, title, money(used), money(new), *contents(key, item))
        for key, (asin, artist, label, title, used, new, item) in replayed(spark, sf01, events).items()
    }
    got = {r.asin: (*tuple(r)[1:7], [tuple(t) for t in r.tracks]) for r in jobs.catalog_from_all_feeds(spark, sf01).collect()}
    assert got == want


def test_refresh_takes_the_newest_valid_item_of_each_asin(spark, sf01, events, contents):
    want = {key: ("kept", *cd) for key, cd in replayed(spark, sf01, []).items()}
    for _, _, _, _, kind, r in events:
        if kind == "item":
            key = r.asin.rstrip(" ")
            status = "added" if want.get(key, ["added"])[0] == "added" else "replaced"
            want[key] = (status, key, r.artist, r.label, r.title, r.used_cents, r.new_cents, r)
    want = {
        asin: (status, artist, label, title, money(used), money(new), *contents(key, item))
        for key, (status, asin, artist, label, title, used, new, item) in want.items()
    }
    got = {r.asin: (*tuple(r)[1:8], [tuple(t) for t in r.tracks]) for r in jobs.refresh_catalog(spark, sf01).collect()}
    assert got == want and {x[0] for x in got.values()} == {"added", "replaced", "kept"}


def test_history_and_monthly_statistics_equal_replays_up_to_each_time(spark, sf01, events):
    replay = jobs.replay_feeds(spark, sf01)
    history = timeline.history(replay.rows).select("*", F.unix_micros("valid_from").alias("a"), F.unix_micros("valid_to").alias("b")).collect()
    by_asin = {}
    for r in sorted(history, key=lambda r: (r.asin, r.a is not None, r.a)):
        values = (r.artist, r.label, r.title, r.low_used_price, r.low_new_price)
        before = by_asin.get(r.asin)
        assert r.a is None or r.b is None or r.a < r.b
        assert before is None or before[0] < r.a or (before[0] == r.a and before[1] != values)
        by_asin[r.asin] = (r.b, values)
    stats = {r.month: tuple(r)[1:] for r in timeline.monthly_stats(timeline.history(replay.rows), *jobs.feed_days(spark, sf01)).collect()}
    assert min(stats) == dt.date(2026, 1, 1) and len(stats) >= 6
    for month in sorted(stats):
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        end = int(end.timestamp() * 1_000_000)
        catalog = replayed(spark, sf01, events, end)
        rows = [(k[0], k[1], k[2], k[3], money(k[4]), money(k[5])) for k in catalog.values()]
        at_end = {
            (r.asin, r.artist, r.label, r.title, r.low_used_price, r.low_new_price)
            for r in history
            if (r.a is None or r.a < end) and (r.b is None or r.b >= end)
        }
        assert at_end == set(rows)
        cd = spark.createDataFrame(rows, read_legacy_cd(spark, sf01).schema)
        assert stats[month] == (len(rows), *price_stats(cd).first())


# Made-up requests and items of one CD.
def test_a_deleted_cd_returns_and_equal_moments_leave_no_period(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    cd = spark.createDataFrame(
        [("A ", "x", "l", "t", Decimal(2), Decimal(4))],
        "asin string, artist string, label string, title string, low_used_price decimal(6,2), low_new_price decimal(6,2)",
    )
    items = spark.createDataFrame(
        [(at(1), 1, 1, "A", "x", "l", "t", 200, 400), (at(5), 2, 1, "A", "x", "l", "t", 200, 400), (at(9), 2, 2, "A", "y", "l", "t", 1, 2)],
        "fetched_at timestamp, page_id bigint, position int, asin string, artist string, label string, title string, used_cents bigint, new_cents bigint",
    )
    feed = spark.createDataFrame(
        [(1, "A", Decimal(8), at(2)), (1, "A", Decimal(8), at(2)), (2, "A", Decimal(4), at(2)), (3, None, Decimal(1), at(2)), (4, "A", Decimal(8), at(4))],
        "request_id bigint, asin string, new_price decimal(12,2), requested_at timestamp",
    )
    deletes = spark.createDataFrame([(9, "A  ", at(3)), (9, "A  ", at(3)), (8, "A", at(3))], "request_id bigint, asin string, requested_at timestamp")
    rows = timeline.replay(cd, items, feed, deletes)
    outcome = {(r.source, r.id, r.position): r.status for r in rows.where("kind = 'outcome'").collect()}
    assert outcome == {
        ("item", 1, 1): "rejected", ("price", 1, None): "updated", ("price", 2, None): "updated", ("price", 3, None): "not_found",
        ("delete", 8, None): "deleted", ("delete", 9, None): "not_found", ("price", 4, None): "not_found",
        ("item", 2, 1): "accepted", ("item", 2, 2): "rejected",
    }
    second = lambda t: None if t is None else t // 1_000_000 % 60
    periods = [(r.asin, second(r.valid_from), second(r.valid_to)) for r in rows.where("kind = 'period'").orderBy("valid_from").collect()]
    assert periods == [("A ", None, 3), ("A", 5, None)]


def test_events_of_a_busy_cd_are_replayed_in_many_tasks(spark, monkeypatch):
    # Made-up requests and items, nearly all of two CDs; some share a moment, come twice or ask for 0.
    rng = random.Random(3)
    at = lambda: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randrange(3000))
    asin = lambda: rng.choice(["A", "A  ", "B", "B", "C", None])
    cd = spark.createDataFrame(
        [("A ", "x", "l", "t", Decimal(20), Decimal(40)), ("A", "y", "l", "t", None, Decimal(30)), ("C", "z", "l", "t", Decimal(9), None)],
        "asin string, artist string, label string, title string, low_used_price decimal(6,2), low_new_price decimal(6,2)",
    )
    items = spark.createDataFrame(
        [(at(), n, 1, rng.choice("ABC"), f"artist {n}", "l", "t", rng.randrange(9999), rng.randrange(1, 9999)) for n in range(60)],
        "fetched_at timestamp, page_id bigint, position int, asin string, artist string, label string, title string, used_cents bigint, new_cents bigint",
    )
    asked = lambda n: Decimal(rng.choice([0, -1, 99999]) if n % 200 == 0 else rng.randrange(1000, 6000)) / 100
    prices = [(n, asin(), asked(n), at()) for n in range(4000)]
    feed = spark.createDataFrame(prices + prices[:300], "request_id bigint, asin string, new_price decimal(12,2), requested_at timestamp")
    deletes = spark.createDataFrame([(n, asin(), at()) for n in range(25)], "request_id bigint, asin string, requested_at timestamp")
    rows = lambda found: sorted(map(str, found.collect()))
    whole = rows(timeline.replay(cd, items, feed, deletes))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(timeline, "PACKED_EVENTS", 7)
    sliced = timeline.replay(cd, items, feed, deletes)
    assert rows(sliced) == whole
    busy = sliced.where("kind = 'outcome' and trim(asin) = 'A'").groupBy(F.spark_partition_id()).count().collect()
    assert len(busy) > 8 and max(r["count"] for r in busy) < 500


def test_catalog_from_sliced_events_equals_a_plain_replay(spark, sf01, events, contents, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    test_catalog_from_all_feeds_equals_a_plain_replay(spark, sf01, events, contents)


def test_history_of_sliced_events_equals_replays_up_to_each_time(spark, sf01, events, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    test_history_and_monthly_statistics_equal_replays_up_to_each_time(spark, sf01, events)
