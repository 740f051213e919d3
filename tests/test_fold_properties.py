"""Randomized checks of the price fold against a plain Python replay."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jewelcase import session
from jewelcase.operators import prices
from jewelcase.operators.prices import price_step
from jewelcase.schema import CD, DELETE_REQUESTS, PRICE_FEED

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
price_cents = st.one_of(st.none(), st.sampled_from([0, 1, 50, 999, 2000, 999_999]), st.integers(1, 999_999))
requested = st.one_of(st.none(), st.sampled_from([-100, 0, 999_999, 1_000_000]), st.integers(0, 999_999))


def dec(c):
    return None if c is None else Decimal(c) / 100


@st.composite
def catalogs(draw):
    # Made-up catalogs and price feeds, generated for the test.
    keys = draw(st.lists(st.sampled_from(["A", "B", "C", "D"]), unique=True, max_size=4))
    cds = [(k, "artist", "label", "title", dec(draw(price_cents)), dec(draw(price_cents))) for k in keys]
    n = draw(st.integers(0, 25))
    reqs = []
    for rid in range(1, n + 1):
        asin = draw(st.sampled_from(["A", "B", "C", "D", "Z", "A  ", "b"]))
        at = T0 + dt.timedelta(hours=draw(st.integers(0, 5)))
        reqs.append((rid, asin, dec(draw(requested)), at, at + dt.timedelta(days=1)))
    copies = draw(st.lists(st.sampled_from(reqs), max_size=5)) if reqs else []
    return cds, reqs + copies


def python_replay(cds, reqs):
    state = {a.rstrip(" "): [None if n is None else int(n * 100), None if u is None else int(u * 100)]
             for a, _, _, _, u, n in cds}
    audit = {}
    for rid, asin, q, at, _ in sorted({r[0]: r for r in reqs}.values(), key=lambda r: (r[3], r[0])):
        k = asin.rstrip(" ")
        if k not in state:
            audit[rid] = ("not_found", None, None)
            continue
        s, state[k][0], state[k][1] = price_step(state[k][0], state[k][1], None if q is None else int(q * 100))
        audit[rid] = (s, state[k][0], state[k][1])
    return state, audit


def cents(d):
    return None if d is None else int(d * 100)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(catalogs())
def test_fold_equals_python_replay(spark, data):
    cds, reqs = data
    cd = spark.createDataFrame(cds, CD)
    feed = spark.createDataFrame(reqs, PRICE_FEED)
    events = prices.price_events(feed)
    state, audit = python_replay(cds, reqs)
    # In so small a feed every CD is busy, so the second form judges settled requests apart.
    for folded in (prices.fold_events(cd, events, partitions=3), prices.replay_events(cd, events)):
        rows = folded.collect()
        requests = [r for r in rows if r.kind == "request"]
        assert {r.asin.rstrip(" "): [r.new_cents, r.used_cents] for r in rows if r.kind == "cd"} == state
        assert {r.request_id: (r.status, r.new_cents, r.used_cents) for r in requests} == audit
        assert len(requests) == len(audit)


def test_requests_after_a_zero_price_or_a_delete_skip_the_ordered_replay(spark):
    at = lambda hour: T0 + dt.timedelta(hours=hour)
    cd = spark.createDataFrame([("A", "a", "l", "t", dec(500), dec(1000)), ("B", "b", "l", "t", None, None)], CD)
    # Made-up requests: (id, ASIN, price, hour).
    asks = [(1, "A", dec(800), 1), (2, "A", dec(0), 2), (3, "A", dec(700), 3), (4, "A", dec(0), 4),
            (5, "B", dec(300), 1), (6, "B", dec(400), 6), (7, "C", dec(100), 1), (4, "A", dec(0), 4)]
    feed = spark.createDataFrame([(i, a, q, at(h), at(h)) for i, a, q, h in asks], PRICE_FEED)
    deletes = spark.createDataFrame(
        [(20, "A", None, at(5)), (21, "A", None, at(6)), (22, None, None, at(1)), (23, "B", None, at(5))], DELETE_REQUESTS
    )
    events = prices.price_events(feed).unionByName(prices.delete_events(deletes))
    ordered, settled = prices.split_settled(cd, events)
    assert sorted(r.request_id for r in ordered.collect()) == [1, 2, 5, 20, 23]
    assert {r.request_id: (r.status, r.new_cents, r.used_cents) for r in settled.collect()} == {
        3: ("rejected", 0, 0),
        4: ("unchanged", 0, 0),
        6: ("not_found", None, None),
        7: ("not_found", None, None),
        21: ("not_found", None, None),
        22: ("not_found", None, None),
    }
    outcome = lambda rows: sorted(map(str, rows.collect()))
    assert outcome(prices.replay_events(cd, events)) == outcome(prices.fold_events(cd, events))


def test_more_requests_are_replayed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    cd = spark.createDataFrame([(f"A{i}", "a", "l", "t", dec(500), dec(1000)) for i in range(300)], CD)
    # Made-up requests, ten for each CD.
    feed = spark.createDataFrame([(i, f"A{i % 300}", dec(700 + i), T0, T0) for i in range(3000)], PRICE_FEED)
    replayed = prices.replay_events(cd, prices.price_events(feed)).where("kind = 'cd'")
    rows = [r.n for r in replayed.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(rows) == 300 and len(rows) > 20


def test_requests_of_a_busy_cd_are_replayed_in_many_tasks(spark, monkeypatch):
    rng = random.Random(5)
    cd = spark.createDataFrame(
        [("A ", "a", "l", "t", dec(500), dec(1000)), ("A", "a", "l", "u", None, None), ("B", "b", "l", "t", dec(90_000), dec(10)), ("C", "c", "l", "t", dec(5), dec(7))],
        CD,
    )
    # Made-up requests, nearly all of two CDs that never get the price 0; some share a moment, come twice or can't be stored.
    asked = lambda: rng.choice([None, -100, 1_000_000, 800, 800, *rng.sample(range(1, 999_999), 9)])
    at = lambda: T0 + dt.timedelta(seconds=rng.randrange(2000))
    asks = [(i, rng.choice(["A", "A  ", "A", "B", "C" if i % 9 == 0 else "B"]), dec(asked()), at(), T0) for i in range(4000)]
    feed = spark.createDataFrame(asks + asks[:300], PRICE_FEED)
    deletes = spark.createDataFrame([(9000, "B", None, T0 + dt.timedelta(seconds=1500))], DELETE_REQUESTS)
    events = prices.price_events(feed).unionByName(prices.delete_events(deletes))
    outcome = lambda rows: sorted(map(str, rows.collect()))
    for rounding in ("truncate", "half_up"):
        whole = outcome(prices.fold_events(cd, events, rounding=rounding))
        with monkeypatch.context() as patched:
            patched.setattr(session, "TASK_ROWS", 100)
            folded = prices.replay_events(cd, events, rounding)
            assert outcome(folded) == whole
            busy = folded.where("kind = 'request' and trim(asin) = 'A'").groupBy(F.spark_partition_id()).count().collect()
            assert len(busy) > 8 and max(r["count"] for r in busy) < 600


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from jewelcase.plans import reports, stats

    def run():
        return (
            sorted(map(tuple, reports.cd_detail(spark, sf01).collect()), key=str),
            sorted(map(tuple, stats.artist_catalog_summary(spark, sf01).collect()), key=str),
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
