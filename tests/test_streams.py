"""Restarting the stream jobs applies nothing twice."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jewelcase import schema as S
from jewelcase import session
from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.operators.prices import daily_request_counts, price_events, price_step
from jewelcase.plans import streams
from jewelcase.plans.pages import load_pages
from jewelcase.sources.tables import (
    price_feed_path,
    read_delete_requests,
    read_price_feed,
    read_search_pages,
    search_pages_path,
    table_path,
)
from jewelcase.streaming import artist_stats, event_stream, page_stream, price_stream
from oracle import assert_matches_sql


def prices_of(store):
    return Counter(map(tuple, store.read().cd.collect()))


def test_replayed_price_batch_is_skipped(spark, sf01, tmp_path):
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    feed = read_price_feed(spark, sf01)
    price_stream.apply_batch(store, feed, 0, str(tmp_path))
    once = prices_of(store)
    # The same batch id again, as after a failure before the stream's commit.
    price_stream.apply_batch(store, feed, 0, str(tmp_path))
    assert prices_of(store) == once
    assert store.current(refresh=True)["seq"] == 1


def test_larger_batches_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    tasks, replay = [], event_stream.replay_events

    def counted(cd, events):
        tasks.append(events.select(F.spark_partition_id()).distinct().count())
        return replay(cd, events)

    monkeypatch.setattr(event_stream, "replay_events", counted)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("A", "a", "l", "t", Decimal(5), Decimal(9))], S.CD).write.parquet(str(tmp_path / "cd"))
    # Made-up requests for one CD.
    feed = spark.createDataFrame([(i, "A", Decimal(1 + i % 50), at, at) for i in range(3000)], S.PRICE_FEED)
    store = artist_stats.cd_store(spark, str(tmp_path / "cd"), str(tmp_path / "catalog"))
    price_stream.apply_batch(store, feed, 0, str(tmp_path / "work"))
    assert tasks == [30]
    assert [r.low_new_price for r in store.read().cd.collect()] == [Decimal(50)]


def test_late_requests_of_a_busy_cd_are_replayed_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    at = lambda i: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i)
    spark.createDataFrame([("A", "a", "l", "t", Decimal(5000), Decimal(9))], S.CD).write.parquet(str(tmp_path / "cd"))
    # Made-up requests for one CD; those of the second batch are late.
    asks = [(i, "A", Decimal(1 + i * 7 % 50), at(i), at(i)) for i in range(2000)]
    store = artist_stats.cd_store(spark, str(tmp_path / "cd"), str(tmp_path / "catalog"))
    for batch, rows in enumerate(([r for r in asks if r[0] % 10], asks[::10])):
        artist_stats.apply_batch(store, price_events(spark.createDataFrame(rows, S.PRICE_FEED)), batch, str(tmp_path / "work"))
    new, used = 900, 500_000
    for ask in asks:
        _, new, used = price_step(new, used, int(ask[2] * 100))
    assert [(r.min_new, r.min_used) for r in artist_stats.current_stats(store, str(tmp_path / "work")).collect()] == [
        (Decimal(new) / 100, Decimal(used) / 100)
    ]
    replayed = spark.read.parquet(str(tmp_path / "work/batches/000001-*/fold/kind=request"))
    assert replayed.count() == 2000 and replayed.select(F.input_file_name()).distinct().count() > 8


def test_price_stream_restart_changes_nothing(spark, sf01, tmp_path):
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    price_stream.apply_stream(store, price_stream.request_stream(spark, price_feed_path(sf01)), str(tmp_path))
    first = prices_of(store)
    seq = store.current(refresh=True)["seq"]
    again = CatalogStore(spark, str(tmp_path / "catalog"))
    price_stream.apply_stream(again, price_stream.request_stream(spark, price_feed_path(sf01)), str(tmp_path))
    assert prices_of(again) == first
    assert again.current(refresh=True)["seq"] == seq


def test_page_stream_restart_loads_nothing_twice(spark, sf01, tmp_path):
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    audit = page_stream.ingest(store, page_stream.page_stream(spark, search_pages_path(sf01)), str(tmp_path))
    rows = audit.count()
    cds = store.read().cd.count()
    # A replayed batch id is skipped; a new batch of the same pages adds nothing.
    page_stream.load_batch(store, read_search_pages(spark, sf01), 0, str(tmp_path))
    page_stream.load_batch(store, read_search_pages(spark, sf01), 99, str(tmp_path))
    assert store.read().cd.count() == cds
    assert page_stream.audit(store, str(tmp_path)).count() == rows


def test_page_audit_survives_a_stop_right_after_publishing(spark, sf01, tmp_path):
    pages = read_search_pages(spark, sf01)
    whole = CatalogStore.from_export(spark, sf01, str(tmp_path / "whole"))
    want = load_pages(whole, pages, str(tmp_path / "load"))
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    page_stream.load_batch(store, pages, 0, str(tmp_path / "stream"))
    # Another job replaces the cd table, then the batch comes again to a new process.
    store.publish(store.read(), keep=("disc", "track"))
    again = CatalogStore(spark, str(tmp_path / "catalog"))
    page_stream.load_batch(again, pages, 0, str(tmp_path / "stream"))
    got = page_stream.audit(again, str(tmp_path / "stream"))
    assert Counter(map(str, got.collect())) == Counter(map(str, want.select(got.columns).collect()))


def test_waiting_page_files_load_in_fetch_order(spark, sf01, tmp_path):
    pages = read_search_pages(spark, sf01)
    middle = pages.agg(F.percentile("page_id", 0.5)).first()[0]
    path = str(tmp_path / "pages")
    for part in (F.col("page_id") > middle, F.col("page_id") <= middle):
        pages.where(part).coalesce(1).write.mode("append").parquet(path)
    whole = CatalogStore.from_export(spark, sf01, str(tmp_path / "whole"))
    load_pages(whole, pages, str(tmp_path / "load"))
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    page_stream.ingest(store, page_stream.page_stream(spark, path), str(tmp_path / "stream"))
    assert prices_of(store) == prices_of(whole)


def mixed_feed(spark, sf01, path):
    """The feed as five files out of order, with some requests in two of them."""
    feed = read_price_feed(spark, sf01).withColumn("part", F.pmod(F.xxhash64("request_id"), F.lit(4)))
    for part in (2, 0, 3, 1):
        feed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
    feed.where("request_id % 50 = 0").drop("part").coalesce(1).write.mode("append").parquet(path)
    return path


def test_feed_in_mixed_files_gives_the_same_prices(spark, sf01, tmp_path):
    whole = CatalogStore.from_export(spark, sf01, str(tmp_path / "whole"))
    price_stream.apply_batch(whole, read_price_feed(spark, sf01), 0, str(tmp_path / "a"))
    path = mixed_feed(spark, sf01, str(tmp_path / "feed"))
    parts = CatalogStore.from_export(spark, sf01, str(tmp_path / "parts"))
    price_stream.apply_stream(parts, price_stream.request_stream(spark, path, max_files=2), str(tmp_path / "b"))
    assert prices_of(parts) == prices_of(whole)


def test_daily_counts_of_mixed_files_match_the_batch_counts(spark, sf01, tmp_path):
    path = mixed_feed(spark, sf01, str(tmp_path / "feed"))
    got = price_stream.run_daily_counts(price_stream.request_stream(spark, path, max_files=2), str(tmp_path / "log"))
    want = daily_request_counts(read_price_feed(spark, sf01))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_batch_is_known_after_another_job_published(spark, sf01, tmp_path):
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "catalog"))
    feed = read_price_feed(spark, sf01)
    price_stream.apply_batch(store, feed, 3, str(tmp_path / "a"))
    store.publish(keep=("cd", "disc", "track"))
    seq = store.current(refresh=True)["seq"]
    price_stream.apply_batch(store, feed, 3, str(tmp_path / "a"))
    assert store.current(refresh=True)["seq"] == seq
    # Another stream counts its own batches.
    price_stream.apply_batch(store, feed.limit(5), 0, str(tmp_path / "b"))
    assert store.current(refresh=True)["seq"] == seq + 1


def test_requests_in_order_are_not_replayed(spark, sf01, tmp_path, monkeypatch):
    feed = read_price_feed(spark, sf01)
    whole = CatalogStore.from_export(spark, sf01, str(tmp_path / "whole"))
    price_stream.apply_batch(whole, feed, 0, str(tmp_path / "a"))
    parts = CatalogStore.from_export(spark, sf01, str(tmp_path / "parts"))
    # A CD is only taken back to the state before the stream when a request of it is late.
    monkeypatch.setattr(parts, "before_stream", lambda stream: pytest.fail("replayed from the start"))
    cuts = feed.agg(F.percentile(F.unix_micros("received_at"), F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    at = F.unix_micros("received_at")
    for number, part in enumerate([at <= cuts[0], (at > cuts[0]) & (at <= cuts[1]), at > cuts[1]]):
        # Every tenth request of earlier batches comes again.
        again = (at <= cuts[min(number, 1)]) & (F.col("request_id") % 10 == 0) if number else F.lit(False)
        price_stream.apply_batch(parts, feed.where(part | again), number, str(tmp_path / "b"))
    assert prices_of(parts) == prices_of(whole)


def test_cd_stored_since_the_stream_began_survives_late_requests(spark, tmp_path):
    requests = lambda *rows: spark.createDataFrame(
        [(i, asin, Decimal(price), dt.datetime(2026, 1, day), dt.datetime(2026, 1, day)) for i, asin, price, day in rows],
        S.PRICE_FEED,
    )
    cds = lambda *asins: spark.createDataFrame([(a, "A", "L", "T", Decimal(4), Decimal(8)) for a in asins], S.CD)
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    store.publish(Catalog.empty(spark).replace(cd=cds("OLD")))
    price_stream.apply_batch(store, requests((1, "OLD", 4, 5), (2, "NEW", 4, 5)), 0, str(tmp_path / "s"))
    store.publish(store.read().replace(cd=store.read().cd.unionByName(cds("NEW"))))
    price_stream.apply_batch(store, requests((3, "OLD", 2, 3), (4, "NEW", 2, 3)), 1, str(tmp_path / "s"))
    got = {r.asin: (r.low_new_price, r.low_used_price) for r in store.read().cd.collect()}
    assert got == {"OLD": (4, 2), "NEW": (2, 1)}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_live_artist_stats_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(streams.live_artist_stats(spark, folder), folder, streams.LIVE_ARTIST_STATS_SQL)


def test_live_artist_stats_of_mixed_files_and_after_a_restart(spark, sf01, tmp_path):
    feeds = mixed_feed(spark, sf01, str(tmp_path / "prices")), str(tmp_path / "deletes")
    read_delete_requests(spark, sf01).repartition(3).write.parquet(feeds[1])
    work = str(tmp_path / "work")
    for _ in range(2):
        store = artist_stats.cd_store(spark, table_path(sf01, "legacy_cd"), f"{work}/catalog")
        got = artist_stats.follow(store, artist_stats.request_events(spark, *feeds, max_files=2), work)
        assert_matches_sql(got, sf01, streams.LIVE_ARTIST_STATS_SQL)
        assert store.current(refresh=True)["seq"] == 3
    # The same batch again, as after a failure before the stream's commit.
    again = price_events(read_price_feed(spark, sf01))
    artist_stats.apply_batch(store, again, 2, work)
    assert_matches_sql(artist_stats.current_stats(store, work), sf01, streams.LIVE_ARTIST_STATS_SQL)
