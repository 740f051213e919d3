"""Stored CDs against newer pages, checked with a plain Python comparison."""

import pytest

from element_tree_reading import read_page, strict_int
from jewelcase.plans import pages as jobs
from jewelcase.sources.tables import read_legacy_cd, read_legacy_track, read_search_pages

FIELDS = {"artist": "artist", "label": "label", "title": "title", "low_new_price": "new_cents", "low_used_price": "used_cents"}


def by_place(track):
    """Nulls first, text by code point."""
    return [(value is not None, value) if value is not None else (False, 0) for value in track]


def expected(cds, stored_tracks, pages):
    last = {}
    for page_id, (fetched_at, body) in pages.items():
        status, reason, items = read_page(body)
        for i in items if status == "ok" else []:
            if i["usable"] and i["asin"] is not None:
                key, order = i["asin"].rstrip(" "), (fetched_at, page_id, i["position"])
                if key not in last or order > last[key][0]:
                    last[key] = (order, i)
    out = {}
    for cd in cds:
        key = cd.asin.rstrip(" ")
        if key not in last:
            continue
        (_, page_id, position), i = last[key]
        cents = lambda v: v if v is None or isinstance(v, str) else int(v * 100)
        changed = sorted(c for c, f in FIELDS.items() if cents(cd[c]) != i[f])
        offered = {(strict_int(d), strict_int(t), title) for _, _, d, t, title in i["tracks"]}
        stored = stored_tracks.get(key, set())
        added, removed = sorted(offered - stored, key=by_place), sorted(stored - offered, key=by_place)
        if changed or added or removed:
            out[cd.asin] = (page_id, position, changed, added, removed)
    return out


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_stale_cds_match_a_plain_comparison(spark, request, scale):
    folder = request.getfixturevalue(scale)
    stored = {}
    for t in read_legacy_track(spark, folder).collect():
        stored.setdefault(t.cd_asin.rstrip(" "), set()).add((t.disc_number, t.number, t.title))
    pages = {r.page_id: (r.fetched_at, r.body) for r in read_search_pages(spark, folder).collect()}
    want = expected(read_legacy_cd(spark, folder).collect(), stored, pages)
    rows = jobs.stale_stored_cds(spark, folder).collect()
    got = {
        r.asin: (r.page_id, r.position, r.changed, [tuple(t) for t in r.added_tracks], [tuple(t) for t in r.removed_tracks])
        for r in rows
    }
    assert len(rows) == len(got) and got == want and want
