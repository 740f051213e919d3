import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.operators import reports as ops
from jewelcase.plans import reports

CASES = [
    ("list_cds", reports.list_cds, reports.LIST_CDS_SQL),
    ("cd_lookup", reports.cd_lookup, reports.CD_LOOKUP_SQL),
    ("cds_by_artist", reports.cds_by_artist, reports.CDS_BY_ARTIST_SQL),
    ("cds_without_discs", reports.cds_without_discs, reports.CDS_WITHOUT_DISCS_SQL),
    ("cd_disc_join", reports.cd_disc_join, reports.CD_DISC_JOIN_SQL),
    ("cd_discs", reports.cd_discs, reports.CD_DISCS_SQL),
    ("disc_tracks", reports.disc_tracks, reports.DISC_TRACKS_SQL),
    ("cd_detail", reports.cd_detail, reports.CD_DETAIL_SQL),
    ("cd_with_disc_count", reports.cd_with_disc_count, reports.CD_WITH_DISC_COUNT_SQL),
    ("result_counts", reports.result_counts, reports.RESULT_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, job, sql, scale):
    from conftest import DATA_DIR

    base = f"{DATA_DIR}/{scale}"
    assert_matches_sql(job(spark, base), base, sql)


def test_listing_order_is_artist_title_asin(spark, sf01):
    assert_matches_sql(reports.list_cds(spark, sf01), sf01, reports.LIST_CDS_SQL, ordered=True)


def test_listing_tsv_lines_in_order(spark, sf01):
    df = reports.listing_tsv_export(spark, sf01)
    assert_matches_sql(df.orderBy("line_no"), sf01, reports.LISTING_TSV_EXPORT_SQL, ordered=True)


def _tiny(spark):
    # Made-up catalog rows for the tests.
    cd = spark.createDataFrame(
        [
            ("B000000001", "Alpha Quartet", "North Records", "First Light", 7.5, 19.99),
            ("B000000002 ", "Beta", "L", "T", None, 1.0),
            ("b000000001", "Gamma", "L", None, 1.0, 2.0),
            ("B000000003", None, "L", "T", 1.0, 2.0),
        ],
        "asin string, artist string, label string, title string, low_used_price double, low_new_price double",
    ).select(
        "asin", "artist", "label", "title",
        F.col("low_used_price").cast("decimal(6,2)").alias("low_used_price"),
        F.col("low_new_price").cast("decimal(6,2)").alias("low_new_price"),
    )
    disc = spark.createDataFrame(
        [("B000000001", 1), ("B000000001", 2), ("B000000001 ", 2), ("B000000002", 1), ("B000000003", 1), ("ZZZ", 1)],
        "cd_asin string, number int",
    )
    track = spark.createDataFrame(
        [
            ("B000000001", 1, "Dawn", 1),
            ("B000000001", 1, "Noon", 2),
            ("B000000001", 2, "Dusk", 1),
            ("B000000001", 2, "Dusk", 1),
            ("B000000002", 1, None, 1),
        ],
        "cd_asin string, disc_number int, title string, number int",
    )
    return Catalog(cd, disc, track)


def test_trailing_spaces_match_case_does_not(spark):
    rows = {r.asin: r.disccnt for r in ops.listing_rows(_tiny(spark)).collect()}
    assert rows == {"B000000001": 3, "B000000002 ": 1, "B000000003": 1}


def test_listing_puts_null_artist_last(spark):
    assert [r.asin for r in ops.list_cds(_tiny(spark)).collect()] == ["B000000001", "B000000002 ", "B000000003"]


def test_cd_detail_keeps_empty_disc_and_dedupes_tracks(spark):
    rows = sorted(ops.cd_detail(_tiny(spark)).collect(), key=lambda r: (r.asin, r.disc_number, r.track_number or 0))
    got = [(r.asin, r.disc_number, r.track_number, r.track_title) for r in rows]
    assert got == [
        ("B000000001", 1, 1, "Dawn"),
        ("B000000001", 1, 2, "Noon"),
        ("B000000001", 2, 1, "Dusk"),
        ("B000000002 ", 1, 1, None),
        ("B000000003", 1, None, None),
    ]


def test_cd_detail_text_golden(spark):
    spark_cd = _tiny(spark)
    one = Catalog(spark_cd.cd.where("asin = 'B000000001'"), spark_cd.disc, spark_cd.track)
    text = ops.cd_detail_text(one).collect()[0].text
    assert text == "\n".join(
        [
            "ASIN\tARTIST\tCDTITLE\tLABEL\tNEWPRICE\tUSEDPRICE\tDISCCNT",
            "'B000000001'\t'Alpha Quartet'\t'First Light'\t'North Records'\t19.99\t7.50\t3",
            "DiscNum: 1",
            "TRACKNUM\tTRACKTITLE",
            "1\t'Dawn'",
            "2\t'Noon'",
            "DiscNum: 2",
            "TRACKNUM\tTRACKTITLE",
            "1\t'Dusk'",
        ]
    )


def test_lookup_of_unknown_asin_is_empty(spark):
    assert ops.cd_lookup(_tiny(spark), "NOPE").count() == 0
    assert ops.cd_lookup(_tiny(spark), "B000000002").count() == 1


def test_lookup_filter_reaches_the_scan(spark, sf01):
    plan = reports.cd_lookup(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(asin), StringStartsWith(asin,XXDF6UE8NY)]" in plan


def test_create_then_drop_catalog(spark, sf01):
    created = {r.name: r.rows for r in reports.create_catalog(spark, sf01).collect()}
    assert set(created) == {"cd_with_disccnt", "cd", "disc", "track"}
    assert created["cd_with_disccnt"] == reports.list_cds(spark, sf01).count()
    dropped = [(r.step, r.name, r.dropped) for r in reports.drop_catalog(spark, sf01).orderBy("step").collect()]
    assert dropped == [(1, "cd_with_disccnt", True), (2, "track", True), (3, "disc", True), (4, "cd", True)]
    assert not spark.catalog.tableExists("cd")


def text_lines(folder):
    """The lines of a text output, part files taken in name order."""
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


def test_export_any_result_as_tsv(spark, tmp_path):
    from jewelcase.sources.text_export import export_tsv

    df = spark.createDataFrame([("b", 2, None), ("a", 1, "x")], "name string, n int, note string")
    export_tsv(df, str(tmp_path / "out"), [F.col("name")])
    assert text_lines(tmp_path / "out") == ["NAME\tN\tNOTE", "'a'\t1\t'x'", "'b'\t2\tnull"]
    export_tsv(df.where("false"), str(tmp_path / "empty"))
    assert text_lines(tmp_path / "empty") == ["NAME\tN\tNOTE"]


def test_listing_text_files_hold_lines_in_order(spark, sf01, tmp_path):
    from jewelcase.catalog import Catalog

    numbered = reports.listing_tsv(Catalog.from_export(spark, sf01), str(tmp_path / "listing"))
    expected = [r.line for r in numbered.orderBy("line_no").collect()]
    assert text_lines(tmp_path / "listing") == expected


def test_cd_detail_for_chosen_cds(spark):
    asins = spark.createDataFrame([("B000000002",)], "asin string")
    rows = [(r.asin, r.disc_number) for r in ops.cd_detail(_tiny(spark), asins).collect()]
    assert rows == [("B000000002 ", 1)]


def test_single_cd_report_lines(spark):
    catalog = Catalog(
        spark.createDataFrame([("A1 ", "An Artist", "L", "T", 1.5, None), ("B", "x", "y", "z", 1.0, 1.0)], "asin string, artist string, label string, title string, low_used_price double, low_new_price double")
        .withColumns({c: F.col(c).cast("decimal(6,2)") for c in ("low_used_price", "low_new_price")}),
        spark.createDataFrame([("A1", 2), ("A1", 1), ("A1 ", 2), ("A12", 5)], "cd_asin string, number int"),
        spark.createDataFrame([("A1", 1, "b", 1), ("A1", 1, None, 1), ("A1", 1, "b", 1), ("A1", 3, "lost", 1)], "cd_asin string, disc_number int, title string, number int"),
    )
    lines = [tuple(r) for r in ops.single_cd_lines(catalog, "A1").orderBy("line_no").collect()]
    assert [n for n, _ in lines] == list(range(1, 9))
    assert [line for _, line in lines][2:] == [
        "DiscNum: 1", "TRACKNUM\tTRACKTITLE", "1\tnull", "1\t'b'", "DiscNum: 2", "TRACKNUM\tTRACKTITLE",
    ]
    assert lines[1][1].startswith("'A1        '\t'An Artist'\t")
    for absent in ("B", "C"):
        assert ops.single_cd_lines(catalog, absent).count() == 1
