import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators import checks as ops
from jewelcase.plans import checks

CASES = [
    ("check_required", checks.check_required, checks.CHECK_REQUIRED_SQL),
    ("check_domains", checks.check_domains, checks.CHECK_DOMAINS_SQL),
    ("check_prices", checks.check_prices, checks.CHECK_PRICES_SQL),
    ("check_disc_number", checks.check_disc_number, checks.CHECK_DISC_NUMBER_SQL),
    ("check_track_number", checks.check_track_number, checks.CHECK_TRACK_NUMBER_SQL),
    ("pk_cd", checks.pk_cd, checks.PK_CD_SQL),
    ("pk_disc_duplicates", checks.pk_disc_duplicates, checks.PK_DISC_DUPLICATES_SQL),
    ("pk_track_duplicates", checks.pk_track_duplicates, checks.PK_TRACK_DUPLICATES_SQL),
    ("fk_disc_orphans", checks.fk_disc_orphans, checks.FK_DISC_ORPHANS_SQL),
    ("fk_track_orphans", checks.fk_track_orphans, checks.FK_TRACK_ORPHANS_SQL),
    ("catalog_violations", checks.catalog_violations, checks.CATALOG_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, job, sql, scale):
    from conftest import DATA_DIR

    base = f"{DATA_DIR}/{scale}"
    assert_matches_sql(job(spark, base), base, sql)


def planted(spark):
    # Made-up catalog rows, each planted to break a known rule.
    cd = spark.createDataFrame(
        [
            ("A1", "x", "l", "t", 1.0, 2.0),
            ("A2", "", "l", "   ", -1.0, 2.0),
            ("A3" + "4" * 9, "y" * 101, "l", "t", None, 2.0),
            ("A4   ", "z", "l", "t", 1.0, 2.0),
        ],
        "asin string, artist string, label string, title string, u double, n double",
    ).select(
        "asin", "artist", "label", "title",
        F.col("u").cast("decimal(6,2)").alias("low_used_price"),
        F.col("n").cast("decimal(6,2)").alias("low_new_price"),
    )
    disc = spark.createDataFrame(
        [("A1", 1), ("A1", 1), ("A1 ", 1), ("A2", 0), ("A4", 1), ("GONE", 1), ("", 1)], "cd_asin string, number int"
    )
    track = spark.createDataFrame(
        [
            ("A1", 1, "a", 1),
            ("A1", 1, "b", 1),
            ("A1", 1, "a", 1),
            ("A1", 1, None, 2),
            ("A1", 1, None, 2),
            ("A2", 0, "c", 0),
            ("A9", 1, "d", 1),
        ],
        "cd_asin string, disc_number int, title string, number int",
    )
    return Catalog(cd, disc, track)


def test_planted_violations_are_counted_exactly(spark, tmp_path):
    from jewelcase.plans.checks import audit_catalog

    counts = {(r.rule, r.table_name): r.rows for r in audit_catalog(planted(spark), str(tmp_path)).collect()}
    assert counts == {
        ("required", "cd"): 2,
        ("domain", "cd"): 1,
        ("price", "cd"): 1,
        ("required", "disc"): 1,
        ("domain", "disc"): 0,
        ("disc_number", "disc"): 1,
        ("disc_key", "disc"): 3,
        ("disc_orphan", "disc"): 2,
        ("required", "track"): 2,
        ("domain", "track"): 0,
        ("track_number", "track"): 1,
        ("track_key", "track"): 2,
        ("track_orphan", "track"): 1,
    }
    # Offending rows were written once per rule.
    quarantined = spark.read.parquet(str(tmp_path / "disc"))
    assert quarantined.where("rule = 'disc_key'").count() == 3


def test_blank_text_is_not_missing(spark):
    missing = {(r.table_name, r.column_name, r.asin) for r in ops.required_violations(planted(spark)).collect()}
    assert ("cd", "title", "A2") not in missing
    assert ("cd", "artist", "A2") in missing
    assert ("track", "title", "A1") in missing


def test_one_number_two_titles_is_not_a_duplicate(spark):
    dups = [(r.cd_asin, r.title, r.number, r.occurrences) for r in ops.duplicate_track_keys(planted(spark).track).collect()]
    assert dups == [("A1", "a", 1, 2)]


def test_cd_keys_differing_in_trailing_spaces_collide(spark):
    rows = [(r.asin, r.occurrences, list(r.stored_as)) for r in ops.duplicate_cd_keys(planted(spark).cd.unionByName(
        planted(spark).cd.where("asin = 'A4   '").withColumn("asin", F.lit("A4")))).collect()]
    assert rows == [("A4", 2, ["A4", "A4   "])]
