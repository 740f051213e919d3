import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.operators import checks
from jewelcase.operators.item_listing import item_listing
from jewelcase.plans import pages as jobs
from jewelcase.sources import xml_pages
from jewelcase.sources.tables import read_search_pages
from element_tree_reading import read_page

# Made-up catalog items for the tests; every value is invented.
ATTRS = "<Artist>Alpha Quartet</Artist><Title>First Light</Title><Label>North Records</Label><NumberOfDiscs>2</NumberOfDiscs>"
OFFER = "<LowestNewPrice><Amount>1999</Amount></LowestNewPrice><LowestUsedPrice><Amount>750</Amount></LowestUsedPrice>"
TRACKS = (
    '<Disc Number="1"><Track Number="1">Dawn</Track><Track Number="2">Noon</Track></Disc>'
    '<Disc Number="2"><Track Number="1">Dusk</Track></Disc>'
)


def item(asin="<ASIN>B000000001</ASIN>", attrs=ATTRS, offer=OFFER, tracks=TRACKS, raw_tracks=None):
    tracks_xml = raw_tracks if raw_tracks is not None else f"<Tracks>{tracks}</Tracks>"
    return f"<Item>{asin}<ItemAttributes>{attrs}</ItemAttributes><OfferSummary>{offer}</OfferSummary>{tracks_xml}</Item>"


def page(*items, root="ItemSearchResponse", before="", after=""):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>{before}<Items>{"".join(items)}</Items>{after}</{root}>'


def pages_df(spark, bodies):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, f"in/p{i + 1:03d}.xml", t0 + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, file_path string, fetched_at timestamp, body string")


def load(spark, tmp_path, bodies, stored: Catalog | None = None):
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    store.publish(stored or Catalog.empty(spark))
    audit = jobs.load_pages(store, pages_df(spark, bodies), str(tmp_path / "run"))
    return store.read(), {(r.page_id, r.position): r for r in audit.collect()}


def one(spark, tmp_path, it):
    catalog, audit = load(spark, tmp_path, [page(it)])
    return catalog, audit[(1, 1)]


def test_plain_item_loads_whole(spark, tmp_path):
    catalog, a = one(spark, tmp_path, item())
    assert a.status == "accepted" and a.reasons == []
    cd = catalog.cd.collect()
    assert [(r.asin, r.artist, r.title, r.label, r.low_new_price, r.low_used_price) for r in cd] == [
        ("B000000001", "Alpha Quartet", "First Light", "North Records", Decimal("19.99"), Decimal("7.50"))
    ]
    assert sorted(map(tuple, catalog.disc.collect())) == [("B000000001", 1), ("B000000001", 2)]
    assert sorted(map(tuple, catalog.track.collect())) == [
        ("B000000001", 1, "Dawn", 1), ("B000000001", 1, "Noon", 2), ("B000000001", 2, "Dusk", 1)
    ]


@pytest.mark.parametrize(
    "attrs,artist",
    [
        ("<Author>Ann Writer</Author><Title>T</Title><Label>L</Label>", "Ann Writer"),
        ("<Author>Ann Writer</Author><Artist>Band</Artist><Title>T</Title><Label>L</Label>", "Ann Writer"),
        ("<Artist>Band</Artist><Author>Ann Writer</Author><Title>T</Title><Label>L</Label>", "Band"),
    ],
)
def test_artist_is_first_of_artist_or_author(spark, tmp_path, attrs, artist):
    catalog, a = one(spark, tmp_path, item(attrs=attrs))
    assert a.status == "accepted"
    assert catalog.cd.collect()[0].artist == artist


def test_empty_artist_before_author_rejects(spark, tmp_path):
    _, a = one(spark, tmp_path, item(attrs="<Artist></Artist><Author>Ann</Author><Title>T</Title><Label>L</Label>"))
    assert a.status == "rejected" and "missing_artist" in a.reasons


def test_first_label_wins_and_padding_is_kept(spark, tmp_path):
    attrs = "<Artist>A</Artist><Title>   </Title><Label> One </Label><Label>Two</Label>"
    catalog, a = one(spark, tmp_path, item(attrs=attrs))
    assert a.status == "accepted"
    r = catalog.cd.collect()[0]
    assert (r.title, r.label) == ("   ", " One ")


@pytest.mark.parametrize(
    "kwargs,reason",
    [
        ({"asin": ""}, "missing_asin"),
        ({"asin": "<ASIN>B0000000011</ASIN>"}, "asin_too_long"),
        ({"attrs": "<Artist>A</Artist><Label>L</Label>"}, "missing_title"),
        ({"attrs": "<Artist>A</Artist><Title>T</Title>"}, "missing_label"),
        ({"attrs": "<Artist>A</Artist><Title>" + "t" * 101 + "</Title><Label>L</Label>"}, "title_too_long"),
        ({"offer": "<LowestNewPrice><Amount>1999</Amount></LowestNewPrice>"}, "bad_used_price"),
        ({"offer": "<LowestNewPrice><Amount>-1</Amount></LowestNewPrice><LowestUsedPrice><Amount>1</Amount></LowestUsedPrice>"}, "bad_new_price"),
        ({"offer": "<LowestNewPrice><Amount>1000000</Amount></LowestNewPrice><LowestUsedPrice><Amount>1</Amount></LowestUsedPrice>"}, "bad_new_price"),
        ({"offer": "<LowestNewPrice><Amount>abc</Amount></LowestNewPrice><LowestUsedPrice><Amount>1</Amount></LowestUsedPrice>"}, "bad_new_price"),
        ({"tracks": '<Disc Number="0"><Track Number="1">a</Track></Disc>'}, "bad_disc_number"),
        ({"tracks": '<Disc><Track Number="1">a</Track></Disc>'}, "bad_disc_number"),
        ({"tracks": '<Disc Number="x"><Track Number="1">a</Track></Disc>'}, "bad_disc_number"),
        ({"tracks": '<Disc Number="1"><Track Number=" 1">a</Track></Disc>'}, "bad_track_number"),
        ({"tracks": '<Disc Number="1"><Track Number="0">a</Track></Disc>'}, "bad_track_number"),
        ({"tracks": '<Disc Number="1"><Track Number="1">a</Track></Disc><Disc Number="01"><Track Number="1">b</Track></Disc>'}, "duplicate_disc_number"),
        ({"tracks": '<Disc Number="1"><Track Number="1">a</Track><Track Number="1">a</Track></Disc>'}, "duplicate_track"),
        ({"tracks": '<Disc Number="1"><Track Number="1">a</Track><Track Number="2"></Track></Disc>'}, "missing_track_title"),
    ],
)
def test_rule_breaks_reject_the_whole_item(spark, tmp_path, kwargs, reason):
    catalog, a = one(spark, tmp_path, item(**kwargs))
    assert a.status == "rejected" and reason in a.reasons
    assert catalog.cd.count() == 0 and catalog.disc.count() == 0 and catalog.track.count() == 0


@pytest.mark.parametrize("amount", ["0", "999999", " 1999 "])
def test_boundary_and_padded_amounts_load(spark, tmp_path, amount):
    offer = f"<LowestNewPrice><Amount>{amount}</Amount></LowestNewPrice><LowestUsedPrice><Amount>1</Amount></LowestUsedPrice>"
    _, a = one(spark, tmp_path, item(offer=offer))
    assert a.status == "accepted"


def test_one_number_two_titles_loads(spark, tmp_path):
    _, a = one(spark, tmp_path, item(tracks='<Disc Number="1"><Track Number="1">a</Track><Track Number="1">b</Track></Disc>'))
    assert a.status == "accepted"


@pytest.mark.parametrize(
    "raw",
    ["", "<Tracks/>", '<Tracks><Disc Number="1"/><Disc Number="2"><Track Number="1">a</Track></Disc></Tracks>'],
)
def test_item_without_first_disc_track_is_skipped(spark, tmp_path, raw):
    catalog, a = one(spark, tmp_path, item(raw_tracks=raw))
    assert a.status == "skipped" and catalog.cd.count() == 0


def test_empty_middle_disc_keeps_earlier_discs_only(spark, tmp_path):
    tracks = (
        '<Disc Number="1"><Track Number="1">a</Track></Disc><Disc Number="2"/>'
        '<Disc Number="x"><Track Number="1">b</Track></Disc>'
    )
    catalog, a = one(spark, tmp_path, item(tracks=tracks))
    assert a.status == "accepted" and (a.kept_discs, a.dropped_discs) == (1, 2)
    assert catalog.disc.collect()[0].number == 1 and catalog.disc.count() == 1


def test_first_valid_item_per_asin_wins(spark, tmp_path):
    bad = item(offer="<LowestNewPrice><Amount>x</Amount></LowestNewPrice>")
    second = item(attrs="<Artist>Second</Artist><Title>T</Title><Label>L</Label>")
    third = item(attrs="<Artist>Third</Artist><Title>T</Title><Label>L</Label>")
    catalog, audit = load(spark, tmp_path, [page(bad, second), page(third)])
    assert [audit[k].status for k in [(1, 1), (1, 2), (2, 1)]] == ["rejected", "accepted", "rejected"]
    assert audit[(2, 1)].reasons == ["duplicate_asin"]
    assert [r.artist for r in catalog.cd.collect()] == ["Second"]


def test_stored_cd_wins_over_items(spark, tmp_path):
    stored = Catalog.empty(spark).replace(
        cd=spark.createDataFrame([("B000000001", "Old", "L", "T", None, None)], Catalog.empty(spark).cd.schema)
    )
    catalog, audit = load(spark, tmp_path, [page(item())], stored)
    assert audit[(1, 1)].status == "rejected" and audit[(1, 1)].reasons == ["duplicate_asin"]
    assert [r.artist for r in catalog.cd.collect()] == ["Old"]


def test_items_outside_items_are_ignored_and_empty_items_harmless(spark, tmp_path):
    other = item(asin="<ASIN>B000000002</ASIN>")
    body = page(item(), before="<Items/>", after=f"{other}<Items>{item(asin='<ASIN>B000000003</ASIN>')}</Items>")
    catalog, audit = load(spark, tmp_path, [body])
    assert sorted(r.asin for r in catalog.cd.collect()) == ["B000000001", "B000000003"]
    assert sorted(audit) == [(1, 1), (1, 2)]


def test_page_quarantine_reasons(spark):
    bodies = [
        page(item()),
        page(item())[:-30],
        page(item(), root="OtherResponse"),
        page(item(raw_tracks="")),
        page(item()) + "<trailing/>",
    ]
    status = xml_pages.page_status(xml_pages.parse_pages(pages_df(spark, bodies)))
    got = {r.page_id: (r.status, r.reason) for r in status.collect()}
    assert got == {
        1: ("ok", None),
        2: ("quarantined", "malformed"),
        3: ("quarantined", "wrong_root"),
        4: ("quarantined", "no_usable_item"),
        5: ("quarantined", "malformed"),
    }


def test_title_is_the_whole_text_of_a_track(spark, tmp_path):
    tracks = (
        '<Disc Number="1"><Track Number="1">a<i>b</i>c</Track><Track Number="2">  </Track>'
        '<Track Number="3">1 &lt; 2 &amp;&#60; <b>3 &gt; 2</b></Track><Track Number="4"/></Disc>'
    )
    fields = xml_pages.item_fields(xml_pages.scan_items(xml_pages.parse_pages(pages_df(spark, [page(item(tracks=tracks))]))))
    titles = [r.title for r in xml_pages.unnest_tracks(fields).orderBy("track_seq").collect()]
    assert titles[:3] == ["abc", "  ", "1 < 2 &< 3 > 2"] and not titles[3]


def test_page_checks_on_blanks_second_roots_and_doctypes(spark):
    good = page(item())
    blanks = " " * 100_000
    start = good.index("<ItemSearchResponse")
    inner = "<!DOCTYPE ItemSearchResponse [<!ELEMENT ItemSearchResponse ANY> ]>"
    bodies = [
        blanks.join(["", good[start:], ""]),
        good[start:].replace("</Items>", "</Items>" + blanks),
        inner + good[start:],
        good + good[start:],
        good + "<Other></Other>",
    ]
    status = [r.reason for r in xml_pages.page_status(xml_pages.parse_pages(pages_df(spark, bodies))).orderBy("page_id").collect()]
    assert status == [None, None, None, "malformed", "malformed"]


def test_dry_run_listing_golden(spark):
    fields = xml_pages.item_fields(xml_pages.scan_items(xml_pages.parse_pages(pages_df(spark, [page(item())]))))
    text = item_listing(fields).collect()[0].text
    assert text == "\n".join(
        [
            "-" * 36,
            "ASIN: B000000001",
            "Artist: Alpha Quartet",
            "Title: First Light",
            "Label: North Records",
            "LowNewPrice: 19.99",
            "LowUsedPrice: 7.50",
            "NumDiscs: 2",
            "\tDiscNumber: 1",
            "\t\tTrack 1: Dawn",
            "\t\tTrack 2: Noon",
            "\tDiscNumber: 2",
            "\t\tTrack 1: Dusk",
        ]
    )


def test_dry_run_stops_at_first_bad_field(spark):
    attrs = "<Artist>A</Artist><Title>T</Title><Label>L</Label>"
    fields = xml_pages.item_fields(xml_pages.scan_items(xml_pages.parse_pages(pages_df(spark, [page(item(attrs=attrs))]))))
    text = item_listing(fields).collect()[0].text
    assert text.endswith("LowUsedPrice: 7.50\nERROR: NumDiscs is missing or not valid")


def test_page_jobs_match_element_tree(spark, sf01):
    rows = duckdb.connect().execute(
        f"select distinct on (page_id) page_id, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    ref = {pid: read_page(body) for pid, body in rows}
    status = {r.page_id: (r.status, r.reason) for r in jobs.xml_file_quarantine(spark, sf01).collect()}
    assert status == {p: v[:2] for p, v in ref.items()}
    expected = {(p, i["position"]): i for p, v in ref.items() for i in v[2]}
    fields = {(r.page_id, r.position): r.asDict() for r in jobs.fields_of(spark, sf01).collect()}
    assert set(fields) == set(expected)
    names = ["asin", "artist", "title", "label", "new_cents", "used_cents", "declared_discs", "usable", "kept_discs", "dropped_discs"]
    for key, want in expected.items():
        assert {n: fields[key][n] for n in names} == {n: want[n] for n in names}, key
    got_tracks = Counter(
        (r.page_id, r.position, r.disc_seq, r.track_seq, r.disc_number_raw, r.track_number_raw, r.title or None)
        for r in jobs.unnest_tracks(spark, sf01).collect()
    )
    want_tracks = Counter((p, i["position"], *t) for p, v in ref.items() for i in v[2] for t in i["tracks"])
    assert got_tracks == want_tracks


def test_unnest_discs_match_element_tree(spark, sf01):
    rows = duckdb.connect().execute(
        f"select distinct on (page_id) page_id, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    want = Counter()
    for pid, body in rows:
        for i in read_page(body)[2]:
            per_disc = Counter((t[0], t[2]) for t in i["tracks"])
            for (seq, raw), n in per_disc.items():
                want[(pid, i["position"], seq, raw, n)] += 1
    got = Counter((r.page_id, r.position, r.disc_seq, r.disc_number_raw, r.tracks) for r in jobs.unnest_discs(spark, sf01).collect())
    assert got == want


def test_repeated_asins_match_item_scan(spark, sf01):
    scan = jobs.xml_item_scan(spark, sf01).collect()
    groups = {}
    for r in scan:
        if r.asin is not None:
            groups.setdefault(r.asin, []).append(r)
    want = {a: (len(v), len({r.page_id for r in v}), min(r.file_path for r in v)) for a, v in groups.items() if len(v) > 1}
    got = {r.asin: (r.items, r.pages, r.first_file) for r in jobs.repeated_item_asins(spark, sf01).collect()}
    assert got == want


def test_restart_equals_uninterrupted_load(spark, sf01, tmp_path):
    def snapshot(store):
        c = store.read()
        return [Counter(map(tuple, c.table(t).collect())) for t in ("cd", "disc", "track")]

    full = CatalogStore.from_export(spark, sf01, str(tmp_path / "full"))
    full_audit = jobs.load_pages(full, read_search_pages(spark, sf01), str(tmp_path / "full-run"))
    pages = read_search_pages(spark, sf01)
    split = CatalogStore.from_export(spark, sf01, str(tmp_path / "split"))
    cut = F.timestamp_micros(F.lit(int(jobs.DEFAULT_RESTART_CUT.timestamp() * 1_000_000)))
    jobs.load_pages(split, pages.where(F.col("fetched_at") < cut), str(tmp_path / "run1"))
    jobs.resume_load(CatalogStore(spark, str(tmp_path / "split")), pages, [str(tmp_path / "run1/out/kind=audit")], str(tmp_path / "run2"))
    assert snapshot(full) == snapshot(split)
    split_audit = jobs.read_audit(spark, str(tmp_path / "run1/out")).unionByName(jobs.read_audit(spark, str(tmp_path / "run2/out")))
    as_rows = lambda df: Counter((r.page_id, r.position, r.status, tuple(r.reasons)) for r in df.collect())
    assert as_rows(full_audit) == as_rows(split_audit)
    statuses = Counter(r.status for r in full_audit.collect())
    assert set(statuses) <= {"accepted", "rejected", "skipped"} and statuses["accepted"] > 0


def test_loading_twice_adds_nothing_and_new_rows_keep_keys(spark, sf01, tmp_path):
    store = CatalogStore.from_export(spark, sf01, str(tmp_path / "c"))
    before = store.read()
    first = jobs.load_pages(store, read_search_pages(spark, sf01), str(tmp_path / "r1"))
    after_one = store.read()
    second = jobs.load_pages(store, read_search_pages(spark, sf01), str(tmp_path / "r2"))
    after_two = store.read()
    assert second.where("status = 'accepted'").count() == 0
    assert after_two.cd.count() == after_one.cd.count() > before.cd.count()
    # Every item has exactly one audit row.
    assert first.groupBy("page_id", "position").count().where("count > 1").count() == 0
    # Rows added by the load break no key rule among themselves.
    new = Catalog(
        spark.read.schema(Catalog.empty(spark).cd.schema).parquet(str(tmp_path / "r1/out/kind=cd")),
        spark.read.schema(Catalog.empty(spark).disc.schema).parquet(str(tmp_path / "r1/out/kind=disc")),
        spark.read.schema(Catalog.empty(spark).track.schema).parquet(str(tmp_path / "r1/out/kind=track")),
    )
    assert checks.duplicate_disc_keys(new.disc).count() == 0
    assert checks.duplicate_track_keys(new.track).count() == 0
    assert checks.disc_orphans(new).count() == 0 and checks.track_orphans(new).count() == 0
    assert checks.required_violations(new).where("table_name <> 'cd' or column_name not in ('artist','label','title')").count() == 0


def test_stream_ingest_equals_batch_load(spark, sf01):
    from jewelcase.plans import streams

    audit = streams.page_stream_ingest(spark, sf01)
    batch = jobs.item_load_audit(spark, sf01)
    as_rows = lambda df: Counter((r.page_id, r.position, r.status, tuple(r.reasons)) for r in df.collect())
    assert as_rows(audit) == as_rows(batch)


def test_title_and_label_can_be_swapped(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    store.publish(Catalog.empty(spark))
    jobs.load_pages(store, pages_df(spark, [page(item())]), str(tmp_path / "run"), swap_title_label=True)
    r = store.read().cd.collect()[0]
    assert (r.title, r.label) == ("North Records", "First Light")


def test_load_audit_matches_python_loader(spark, sf01):
    from element_tree_reading import decide

    con = duckdb.connect()
    pages = con.execute(
        f"select distinct on (page_id) page_id, file_path, fetched_at, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    stored = [a.rstrip(" ") for (a,) in con.execute(f"select asin from '{sf01}/legacy_cd.parquet'").fetchall()]
    want = decide(pages, stored)
    audit = jobs.item_load_audit(spark, sf01)
    got = {(r.page_id, r.position): (r.status, tuple(sorted(r.reasons))) for r in audit.collect()}
    assert got == want
    assert Counter(s for s, _ in got.values())["accepted"] > 0
    counts = {(r.status, r.reason): r.items for r in jobs.reason_counts(audit).collect()}
    expected = Counter()
    for status, reasons in want.values():
        for reason in reasons or (None,):
            expected[(status, reason)] += 1
    assert counts == dict(expected)


def test_declared_vs_kept_matches_element_tree(spark, sf01):
    rows = duckdb.connect().execute(
        f"select distinct on (page_id) page_id, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    want = {
        (pid, i["position"]): (i["asin"], i["declared_discs"], i["kept_discs"])
        for pid, body in rows
        for i in read_page(body)[2]
        if i["usable"] and i["declared_discs"] != i["kept_discs"]
    }
    got = {(r.page_id, r.position): (r.asin, r.declared_discs, r.kept_discs) for r in jobs.declared_vs_kept_discs(spark, sf01).collect()}
    assert got == want


def test_loaded_rows_match_python_loader(spark, sf01, tmp_path):
    from element_tree_reading import accepted_rows, decide

    con = duckdb.connect()
    pages = con.execute(
        f"select distinct on (page_id) page_id, file_path, fetched_at, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    stored = [a.rstrip(" ") for (a,) in con.execute(f"select asin from '{sf01}/legacy_cd.parquet'").fetchall()]
    want_cd, want_disc, want_track = accepted_rows(pages, decide(pages, stored))
    jobs.load_pages(CatalogStore.from_export(spark, sf01, str(tmp_path / "c")), read_search_pages(spark, sf01), str(tmp_path / "run"))
    schema = Catalog.empty(spark)
    out = str(tmp_path / "run/out")
    cd = spark.read.schema(schema.cd.schema).parquet(f"{out}/kind=cd")
    got_cd = [(r.asin, r.artist, r.label, r.title, int(r.low_used_price * 100), int(r.low_new_price * 100)) for r in cd.collect()]
    assert Counter(got_cd) == Counter(want_cd)
    disc = spark.read.schema(schema.disc.schema).parquet(f"{out}/kind=disc")
    assert Counter(map(tuple, disc.collect())) == Counter(want_disc)
    track = spark.read.schema(schema.track.schema).parquet(f"{out}/kind=track")
    assert Counter(map(tuple, track.collect())) == Counter(want_track)


def test_listing_after_a_load_has_stored_and_accepted_cds(spark, sf01):
    from element_tree_reading import accepted_rows, decide

    con = duckdb.connect()
    pages = con.execute(
        f"select distinct on (page_id) page_id, file_path, fetched_at, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    stored = con.execute(f"select rtrim(asin), title from '{sf01}/legacy_cd.parquet'").fetchall()
    cds, discs, _ = accepted_rows(pages, decide(pages, [asin for asin, _ in stored]))
    titles = dict(stored) | {asin: title for asin, _, _, title, _, _ in cds}
    with_discs = {a for (a,) in con.execute(f"select distinct rtrim(cd_asin) from '{sf01}/legacy_disc.parquet'").fetchall()}
    with_discs |= {asin for asin, _ in discs}
    listed = jobs.loaded_catalog_listing(spark, sf01).collect()
    assert Counter((r.asin.rstrip(" "), r.cdtitle) for r in listed) == Counter((a, t) for a, t in titles.items() if a in with_discs)


def test_restart_job_gives_the_tables_of_one_load(spark, sf01):
    restarted = Counter(map(tuple, jobs.load_catalog_restart(spark, sf01).collect()))
    assert restarted == Counter(map(tuple, jobs.load_catalog(spark, sf01).collect()))


def test_dry_run_lists_every_usable_item(spark, sf01):
    rows = duckdb.connect().execute(
        f"select distinct on (page_id) page_id, body from '{sf01}/search_pages.parquet'"
    ).fetchall()
    want = Counter(page_id for page_id, body in rows for i in read_page(body)[2] if i["usable"])
    listed = jobs.item_listing_text(spark, sf01)
    assert Counter(r.page_id for r in listed.collect()) == want


def test_cdata_and_comments_are_not_mistaken_for_markup(spark):
    attrs = (
        "<!-- <Title>no</Title> <![CDATA[ --><Author><![CDATA[A&B]]></Author>"
        "<Title><![CDATA[The <Author> & &lt; song]]></Title><Label>L<!-- x > y -->1</Label>"
    )
    tracks = (
        '<Disc Number="&lt;1"><Track Number="a&amp;b">a<![CDATA[b<c>d]]>e</Track>'
        '<Track Number="2"><![CDATA[</Track>]]]]><![CDATA[>]]></Track><Track Number="3">x<!-- <i> -->y</Track></Disc>'
    )
    fields = xml_pages.item_fields(xml_pages.scan_items(xml_pages.parse_pages(pages_df(spark, [page(item(attrs=attrs, tracks=tracks))]))))
    row = fields.first()
    assert (row.artist, row.title, row.label) == ("A&B", "The <Author> & &lt; song", "L1")
    found = [(r.disc_number_raw, r.track_number_raw, r.title) for r in xml_pages.unnest_tracks(fields).orderBy("track_seq").collect()]
    assert found == [("<1", "a&b", "ab<c>de"), ("<1", "2", "</Track>]]>"), ("<1", "3", "xy")]
