"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans."""

import re

import pytest

from jewelcase.plans import changes, checks, pages, reports, stats

JOBS = [
    reports.list_cds,
    reports.cd_detail,
    reports.disc_tracks,
    reports.cd_discs,
    checks.check_required,
    checks.fk_track_orphans,
    stats.price_stats_by_artist,
    stats.artist_catalog_summary,
    stats.approx_price_quantiles,
    changes.price_request_preview,
    changes.top_repriced_cds,
    changes.delete_audit,
    changes.late_price_requests,
    pages.item_fields,
    pages.repeated_item_asins,
    pages.declared_vs_kept_discs,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_python(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text


def test_statistics_read_only_price_columns(spark, sf01):
    text = plan_text(stats.price_stats(spark, sf01))
    assert "ReadSchema: struct<low_used_price:decimal(6,2),low_new_price:decimal(6,2)>" in text


def test_artist_filter_reaches_the_scan(spark, sf01):
    text = plan_text(reports.cds_by_artist(spark, sf01))
    assert "PushedFilters: [IsNotNull(artist), EqualTo(artist,Assorted Performers)]" in text


def test_listing_reads_only_needed_disc_column(spark, sf01):
    text = plan_text(reports.list_cds(spark, sf01))
    assert "ReadSchema: struct<cd_asin:string>" in text


def test_price_fold_is_one_shuffle_by_cd_key(spark, sf01):
    from jewelcase.catalog import Catalog
    from jewelcase.operators import prices
    from jewelcase.sources.tables import read_price_feed

    folded = prices.fold_events(Catalog.from_export(spark, sf01).cd, prices.price_events(read_price_feed(spark, sf01)))
    text = plan_text(folded)
    assert text.count("Exchange hashpartitioning") == 1
    assert "MapInArrow" in text and "Join" not in text


def test_requests_of_a_frozen_cd_are_spread_and_not_sorted_for_the_join(spark):
    from jewelcase import schema as S
    from jewelcase.operators import prices

    text = plan_text(prices.frozen_prices(spark.createDataFrame([], S.CD), spark.createDataFrame([], S.PRICE_FEED)))
    assert "ShuffledHashJoin" in text
    assert re.search(r"hashpartitioning\(_key#\d+, _order#\d+, \d+\), REPARTITION_BY_NUM", text)


@pytest.mark.parametrize("job", [checks.check_required, checks.check_domains], ids=["required", "domains"])
def test_column_checks_read_each_table_once(spark, sf01, job):
    assert plan_text(job(spark, sf01)).count("FileScan parquet") == 3


def test_late_requests_are_filtered_before_the_shuffle(spark, sf01):
    text = plan_text(changes.late_price_requests(spark, sf01))
    assert text.index("Exchange") < text.index("Filter") and "SortAggregate" not in text


def test_page_copies_are_dropped_before_parsing(spark, sf01):
    above_items = plan_text(pages.item_fields(spark, sf01)).split("Generate")[0]
    assert "Exchange" not in above_items and "Sort" not in above_items
