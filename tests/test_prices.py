import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from jewelcase import session
from jewelcase.operators import prices as ops
from jewelcase.operators.prices import price_step
from jewelcase.plans import changes, streams


@pytest.mark.parametrize(
    "start,updates,end",
    [
        ((2000, 1000), [3000], (3000, 1500)),
        ((2000, 1000), [2000], (2000, 1000)),
        ((3000, 2000), [1000], (1000, 666)),
        ((3000, 1000), [1000, 3000], (3000, 999)),
        ((2000, 1000), [0, 500], (0, 0)),
        ((2000, 1000), [-100, 1_000_000], (2000, 1000)),
        ((100, 900_000), [200], (100, 900_000)),
        ((None, 1000), [500], (500, 1000)),
        ((2000, None), [500], (500, None)),
        ((2000, 1000), [None], (2000, 1000)),
    ],
)
def test_price_step_sequences(start, updates, end):
    p, u = start
    for q in updates:
        _, p, u = price_step(p, u, q)
    assert (p, u) == end


def test_truncation_toward_zero_for_negative_used_price():
    assert price_step(300, -100, 200) == ("updated", 200, -66)


cents = st.one_of(st.none(), st.integers(min_value=-5, max_value=1_000_005))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(cents, cents, cents), min_size=1, max_size=30))
def test_column_step_equals_python_step(spark_session_for_hypothesis, triples):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame(triples, "p bigint, u bigint, q bigint")
    status, new, used = ops.price_step_columns(F.col("p"), F.col("u"), F.col("q"))
    got = [tuple(r) for r in df.select(status, new, used).collect()]
    assert got == [price_step(p, u, q) for p, u, q in triples]


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    return spark


def brute_force(base, order="requested_at"):
    con = duckdb.connect()
    cds = con.execute(
        f"select asin, cast(low_new_price*100 as bigint), cast(low_used_price*100 as bigint) from '{base}/legacy_cd.parquet'"
    ).fetchall()
    feed = con.execute(
        f"select distinct on (request_id) request_id, asin, cast(new_price*100 as bigint), {order} from '{base}/price_feed.parquet'"
    ).fetchall()
    state = {a.rstrip(" "): [p, u] for a, p, u in cds}
    audit = {}
    for rid, asin, q, _ in sorted(feed, key=lambda r: (r[3], r[0])):
        k = asin.rstrip(" ")
        if k not in state:
            audit[rid] = ("not_found", None, None)
            continue
        s, state[k][0], state[k][1] = price_step(state[k][0], state[k][1], q)
        audit[rid] = (s, state[k][0], state[k][1])
    return state, audit


def cents_of(d):
    return None if d is None else int(d * 100)


def cd_state(df):
    return {r.asin.rstrip(" "): [cents_of(r.low_new_price), cents_of(r.low_used_price)] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_and_audit_match_brute_force(spark, scale):
    from conftest import DATA_DIR

    base = f"{DATA_DIR}/{scale}"
    state, audit = brute_force(base)
    assert cd_state(changes.replay_price_updates(spark, base)) == state
    got = {r.request_id: (r.status, cents_of(r.new_price), cents_of(r.used_price)) for r in changes.price_change_audit(spark, base).collect()}
    assert got == audit
    summary = {r.status: r.requests for r in changes.price_change_summary(spark, base).collect()}
    want = Counter(v[0] for v in audit.values())
    assert summary == {s: want.get(s, 0) for s in ops.STATUSES}


def test_replay_resume_equals_one_replay(spark, sf01):
    state, _ = brute_force(sf01)
    assert cd_state(changes.price_replay_resume(spark, sf01)) == state
    # A cut before all requests and one after all requests give the same table.
    early = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    assert cd_state(changes.price_replay_resume(spark, sf01, early)) == state


def test_stream_matches_brute_force_in_arrival_order(spark, sf01):
    state, _ = brute_force(sf01, order="received_at")
    assert cd_state(streams.price_feed_stream(spark, sf01)) == state


def test_preview_takes_each_request_alone(spark, sf01):
    con = duckdb.connect()
    stored = {
        a.rstrip(" "): (p, u)
        for a, p, u in con.execute(
            f"select asin, cast(low_new_price*100 as bigint), cast(low_used_price*100 as bigint) from '{sf01}/legacy_cd.parquet'"
        ).fetchall()
    }
    feed = con.execute(
        f"select distinct on (request_id) request_id, asin, cast(new_price*100 as bigint) from '{sf01}/price_feed.parquet'"
    ).fetchall()
    want = {}
    for rid, asin, q in feed:
        k = asin.rstrip(" ")
        want[rid] = ("not_found", None, None) if k not in stored else price_step(*stored[k], q)
    got = {
        r.request_id: (r.status, cents_of(r.new_price), cents_of(r.used_price))
        for r in changes.price_request_preview(spark, sf01).collect()
    }
    assert got == want


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("frozen", changes.frozen_prices, changes.FROZEN_PRICES_SQL),
        ("late", changes.late_price_requests, changes.LATE_PRICE_REQUESTS_SQL),
        ("preview", changes.price_request_preview, changes.PRICE_REQUEST_PREVIEW_SQL),
        ("top", changes.top_repriced_cds, changes.TOP_REPRICED_CDS_SQL),
        ("daily", streams.daily_price_requests, changes.DAILY_PRICE_REQUESTS_SQL),
    ],
)
def test_feed_reports_match_sql(spark, sf01, name, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def test_daily_batch_and_stream_agree(spark, sf01):
    from jewelcase.sources.tables import read_price_feed

    batch = ops.daily_request_counts(read_price_feed(spark, sf01))
    stream = streams.daily_price_requests(spark, sf01)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))


def test_distinct_estimate_within_five_percent(spark, sf01):
    exact = dict(
        duckdb.connect().execute(
            f"select cast(requested_at at time zone 'UTC' as date), count(distinct asin) from '{sf01}/price_feed.parquet' group by 1"
        ).fetchall()
    )
    got = {r.day: r.cds for r in changes.approx_distinct_repriced(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_k_keeps_ties_at_the_cut(spark):
    # Made-up CDs and requests for the test.
    cd = spark.createDataFrame([(f"C{i}", "a", "t", Decimal("1.00"), Decimal("1.00")) for i in range(5)],
                               "asin string, artist string, title string, low_used_price decimal(6,2), low_new_price decimal(6,2)")
    rows = []
    rid = 0
    for i, n in enumerate([3, 2, 2, 2, 1]):
        for _ in range(n):
            rid += 1
            rows.append((rid, f"C{i}", Decimal("5.00")))
    rows.append((rid, "C4", Decimal("5.00")))  # a redelivered copy counts once
    feed = spark.createDataFrame(rows, "request_id bigint, asin string, new_price decimal(12,2)")
    got = sorted((r.asin, r.requests, r.rank) for r in ops.top_repriced(cd, feed, 2).collect())
    assert got == [("C0", 3, 1), ("C1", 2, 2), ("C2", 2, 2), ("C3", 2, 2)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (changes.replay_price_updates, changes.REPLAY_PRICE_UPDATES_SQL),
        (changes.price_change_audit, changes.PRICE_CHANGE_AUDIT_SQL),
        (changes.price_change_summary, changes.PRICE_CHANGE_SUMMARY_SQL),
        (streams.price_feed_stream, changes.PRICE_FEED_STREAM_SQL),
        (changes.catalog_after_changes, changes.CATALOG_AFTER_CHANGES_SQL),
    ],
    ids=["replay", "audit", "summary", "stream", "after_changes"],
)
def test_replay_matches_recursive_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_audit_of_a_busy_cd_is_written_by_many_tasks(spark, sf01, monkeypatch):
    whole = Counter(map(tuple, changes.price_change_audit(spark, sf01).collect()))
    monkeypatch.setattr(session, "TASK_ROWS", 150)
    audit = changes.price_change_audit(spark, sf01)
    assert Counter(map(tuple, audit.collect())) == whole
    # X00K9NBCBT has the most requests of all stored CDs that never get the price 0.
    assert audit.where("trim(asin) = 'X00K9NBCBT'").select(F.input_file_name()).distinct().count() > 4


def test_outcomes_of_sliced_requests_match_sql(spark, odd, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 150)
    assert_matches_sql(changes.price_change_summary(spark, odd), odd, changes.PRICE_CHANGE_SUMMARY_SQL)


def test_half_up_rounding_option(spark):
    assert price_step(3000, 2000, 1000, half_up=True) == ("updated", 1000, 667)
    assert price_step(3000, 2000, 1000) == ("updated", 1000, 666)
    assert price_step(300, -100, 200, half_up=True) == ("updated", 200, -67)
    df = spark.createDataFrame([(3000, 2000, 1000), (300, -100, 200)], "p bigint, u bigint, q bigint")
    status, new, used = ops.price_step_columns(F.col("p"), F.col("u"), F.col("q"), rounding="half_up")
    assert [tuple(r) for r in df.select(status, new, used).collect()] == [("updated", 1000, 667), ("updated", 200, -67)]


def test_update_prices_returns_catalog_and_audit(spark, sf01):
    from jewelcase.catalog import Catalog
    from jewelcase.sources.tables import read_price_feed

    state, audit = brute_force(sf01)
    catalog, got_audit = ops.update_prices(Catalog.from_export(spark, sf01), read_price_feed(spark, sf01))
    assert cd_state(catalog.cd) == state
    assert got_audit.count() == len(audit)
