import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from jewelcase import schema as S
from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.operators import checks, load
from jewelcase.plans import imports, pages
from jewelcase.sources import xml_pages
from jewelcase.sources.tables import read_legacy_cd, read_search_pages
from oracle import assert_matches_sql
from test_pages import item, page, pages_df


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_import_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(imports.legacy_catalog_import(spark, folder), folder, imports.LEGACY_CATALOG_IMPORT_SQL)


def test_imported_tables_keep_every_rule_and_no_row_is_lost(spark, sf01, tmp_path):
    old = Catalog.from_export(spark, sf01)
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    outcome = imports.import_catalog(store, old, str(tmp_path / "import"))
    new = store.read()
    assert new.cd.count() == outcome.where("accepted").count() > 0
    for table, flagged in checks.flag_rows(new).items():
        assert checks.quarantine(flagged, table).isEmpty()
        left = spark.read.parquet(str(tmp_path / "import" / table / "accepted=false"))
        assert new.table(table).count() + left.count() == old.table(table).count()


def test_outcomes_per_day(spark):
    # Made-up items, each with the faults its line names.
    offer = "<LowestNewPrice><Amount>{}</Amount></LowestNewPrice><LowestUsedPrice><Amount>{}</Amount></LowestUsedPrice>"
    disc = '<Disc Number="{}"><Track Number="{}">One</Track><Track Number="{}">One</Track></Disc>'
    bodies = [
        page(
            item(),  # accepted
            item(),  # the same ASIN again
            item(tracks=""),  # skipped
            item(asin="", offer=offer.format(1_000_000, -1)),  # no ASIN, one price too high, one negative
            item(tracks=disc.format(0, 1, "01")),  # disc number 0, a track twice
            item(tracks=disc.format("x", 0, 2) + disc.format("x", 1, 2)),  # unreadable disc numbers, track number 0
        )
    ]
    fields = xml_pages.item_fields(xml_pages.scan_items(xml_pages.parse_pages(pages_df(spark, bodies))))
    got = {(r.day, r.outcome): r["items"] for r in pages.daily_outcomes(Catalog.empty(spark).cd, fields).collect()}
    want = {"accepted": 1, "skipped": 1, "rejected": 4, "cd_key": 1, "required": 2, "domain": 1, "price": 1,
            "disc_number": 1, "track_key": 1, "track_number": 1}
    assert got == {(dt.date(2026, 1, 1), outcome): n for outcome, n in want.items()}


def test_every_rejected_item_breaks_a_named_rule(spark, sf01):
    decided = load.item_outcomes(load.decide_items(read_legacy_cd(spark, sf01), pages.fields_of(spark, sf01)))
    assert decided.where("(status = 'rejected') != (size(outcomes) > 1)").isEmpty()


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_export_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(imports.catalog_xml_export(spark, folder), folder, imports.CATALOG_XML_EXPORT_SQL)


def rows_of(catalog):
    return {t: Counter(map(tuple, catalog.table(t).collect())) for t in ("cd", "disc", "track")}


def load_exported(spark, folder):
    store = CatalogStore(spark, f"{folder}/catalog")
    store.publish(Catalog.empty(spark))
    pages.load_pages(store, read_search_pages(spark, folder), f"{folder}/load")
    return store.read()


def test_loading_an_export_gives_back_its_cds(spark, sf01, tmp_path):
    old = Catalog.from_export(spark, sf01)
    exported = imports.export_documents(old, str(tmp_path)).select("asin")
    kept = lambda rows, key: rows.join(exported.withColumnRenamed("asin", key), key, "left_semi")
    want = Catalog(kept(old.cd, "asin"), kept(old.disc, "cd_asin"), kept(old.track, "cd_asin"))
    got = load_exported(spark, str(tmp_path))
    assert exported.count() > 100 and rows_of(got) == rows_of(want)


def test_export_of_odd_texts_and_what_it_leaves_out(spark, tmp_path):
    # Made-up CDs: texts that look like markup, then one CD for each reason to stay.
    odd = " <Author> & &lt; ]]> <!-- \r\n\t\u00e9\U0001f3b5 "
    price = Decimal("9.99")
    cd = [(a, odd if a == "ODD" else "A", "L", odd if a == "ODD" else "T", price, price) for a in ("ODD", "NODISC", "EMPTY", "CTRL")]
    cd.append(("RULE", None, "L", "T", price, price))
    disc = [("ODD", 2), ("ODD", 10), ("EMPTY", 1), ("EMPTY", 2), ("CTRL", 1), ("RULE", 1)]
    track = [("ODD", 2, odd, 1), ("ODD", 2, "b", 1), ("ODD", 10, "c", 3), ("EMPTY", 1, "d", 1), ("CTRL", 1, "e\x01", 1), ("RULE", 1, "f", 1)]
    catalog = Catalog(*(spark.createDataFrame(rows, s) for rows, s in ((cd, S.CD), (disc, S.DISC), (track, S.TRACK))))
    assert [r.asin for r in imports.export_documents(catalog, str(tmp_path)).collect()] == ["ODD"]
    outcomes = {r.asin: r.left_out for r in spark.read.parquet(str(tmp_path / "cds")).collect()}
    assert outcomes == {"ODD": None, "NODISC": "no_disc", "EMPTY": "disc_without_tracks", "CTRL": "forbidden_character",
                        "RULE": "breaks_rule"}
    only = lambda rows, key: rows.where(f"{key} = 'ODD'")
    want = Catalog(only(catalog.cd, "asin"), only(catalog.disc, "cd_asin"), only(catalog.track, "cd_asin"))
    assert rows_of(load_exported(spark, str(tmp_path))) == rows_of(want)


def test_export_of_an_empty_catalog(spark, tmp_path):
    assert imports.export_documents(Catalog.empty(spark), str(tmp_path)).isEmpty()
    assert read_search_pages(spark, str(tmp_path)).isEmpty()
