import unicodedata
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from jewelcase.operators import stats as ops
from jewelcase.plans import stats

CASES = [
    ("price_stats", stats.price_stats, stats.PRICE_STATS_SQL),
    ("artist_price_stats", stats.artist_price_stats, stats.ARTIST_PRICE_STATS_SQL),
    ("price_stats_by_artist", stats.price_stats_by_artist, stats.PRICE_STATS_BY_ARTIST_SQL),
    ("artist_catalog_summary", stats.artist_catalog_summary, stats.ARTIST_CATALOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stats_match_sql(spark, name, job, sql, scale):
    from conftest import DATA_DIR

    base = f"{DATA_DIR}/{scale}"
    assert_matches_sql(job(spark, base), base, sql)


def prices(spark, pairs):
    # Made-up CDs carrying the given prices.
    df = spark.createDataFrame([(f"A{i}", "x", n, u) for i, (n, u) in enumerate(pairs)], "asin string, artist string, n string, u string")
    return df.select(
        "asin", "artist",
        F.col("n").cast("decimal(6,2)").alias("low_new_price"),
        F.col("u").cast("decimal(6,2)").alias("low_used_price"),
    )


def test_average_truncates_to_the_cent(spark):
    row = ops.price_stats(prices(spark, [("10.00", "1.00"), ("10.01", None)])).collect()[0]
    assert row.avg_new == Decimal("10.00") and row.avg_used == Decimal("1.00")


def test_average_is_exact_not_rounded_first(spark):
    pairs = [("1.00", "1.00")] * 29_999 + [("0.99", "0.99")]
    row = ops.price_stats(prices(spark, pairs)).collect()[0]
    assert row.avg_new == Decimal("0.99")


def test_unknown_artist_gives_one_row_of_nulls(spark):
    rows = ops.price_stats(prices(spark, [("1.00", "1.00")]), artist="nobody").collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_name_variants_match_brute_force(spark, sf01):
    got = {r.normal_form: (tuple(r.variants), r.cds) for r in stats.artist_name_variants(spark, sf01).collect()}
    names = [r[0] for r in duckdb.connect().execute(f"select artist from '{sf01}/legacy_cd.parquet' where artist is not null").fetchall()]
    groups = {}
    for n in names:
        groups.setdefault(unicodedata.normalize("NFC", n.strip()).lower(), Counter())[n] += 1
    want = {k: (tuple(sorted(v)), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    assert got == want and got


def test_quantiles_are_stored_values_within_rank_error(spark, sf01):
    rows = stats.approx_price_quantiles(spark, sf01).collect()
    assert len(rows) == 10
    con = duckdb.connect()
    for r in rows:
        col = "low_new_price" if r.price == "new" else "low_used_price"
        values = sorted(v for (v,) in con.execute(f"select {col} from '{sf01}/legacy_cd.parquet' where {col} is not null").fetchall())
        n = len(values)
        assert r.value in values
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_half_up_average_option(spark):
    row = ops.price_stats(prices(spark, [("10.00", "1.00"), ("10.01", "1.00")]), rounding="half_up").collect()[0]
    assert row.avg_new == Decimal("10.01")
