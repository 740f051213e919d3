"""Randomized pages: the Spark load decides every item as the Python loader does."""

import datetime as dt
import tempfile
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from element_tree_reading import decide
from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.plans import pages as jobs

# Made-up item parts for the test; each choice is a clean or a dirty variant.
ASINS = ["<ASIN>B000000001</ASIN>", "<ASIN>B000000002</ASIN>", "<ASIN>b000000001 </ASIN>", "<ASIN></ASIN>", "",
         "<ASIN>B0000000011</ASIN>"]
ARTISTS = ["<Artist>Alpha</Artist>", "<Author>Ann</Author>", "<Artist></Artist><Author>Ann</Author>", "<Artist>  </Artist>", ""]
TITLES = ["<Title>Light</Title>", "<Title> padded </Title>", "<Title>" + "t" * 101 + "</Title>", ""]
LABELS = ["<Label>North</Label>", "<Label>One</Label><Label>Two</Label>", "<Label></Label>"]
AMOUNTS = ["1999", " 750 ", "0", "999999", "-1", "1000000", "n/a", None]
DISC_NUMBERS = ['Number="1"', 'Number="2"', 'Number="01"', 'Number="0"', 'Number="x"', ""]
TRACKS = ['<Track Number="1">Dawn</Track>', '<Track Number="2">Noon</Track>', '<Track Number=" 3">Dusk</Track>',
          '<Track Number="0">Zero</Track>', '<Track Number="4"></Track>', '<Track Number="5">a<i>b</i>c</Track>']


@st.composite
def items(draw):
    def amount(tag):
        a = draw(st.sampled_from(AMOUNTS))
        return "" if a is None else f"<{tag}><Amount>{a}</Amount></{tag}>"

    discs = []
    for _ in range(draw(st.integers(0, 3))):
        tracks = "".join(draw(st.lists(st.sampled_from(TRACKS), max_size=3)))
        discs.append(f"<Disc {draw(st.sampled_from(DISC_NUMBERS))}>{tracks}</Disc>")
    attrs = draw(st.sampled_from(ARTISTS)) + draw(st.sampled_from(TITLES)) + draw(st.sampled_from(LABELS))
    offer = amount("LowestNewPrice") + amount("LowestUsedPrice")
    return (
        f"<Item>{draw(st.sampled_from(ASINS))}<ItemAttributes>{attrs}</ItemAttributes>"
        f"<OfferSummary>{offer}</OfferSummary><Tracks>{''.join(discs)}</Tracks></Item>"
    )


@st.composite
def page_sets(draw):
    bodies = []
    for _ in range(draw(st.integers(1, 3))):
        its = "".join(draw(st.lists(items(), min_size=1, max_size=4)))
        bodies.append(f"<ItemSearchResponse><Items>{its}</Items></ItemSearchResponse>")
    return bodies


ROOT = tempfile.mkdtemp(prefix="load-properties-")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(page_sets())
def test_load_decisions_match_python_loader(spark, bodies):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, f"in/p{i:03d}.xml", t0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id bigint, file_path string, fetched_at timestamp, body string")
    run = f"{ROOT}/{uuid.uuid4().hex}"
    store = CatalogStore(spark, f"{run}/catalog")
    store.publish(Catalog.empty(spark))
    audit = jobs.load_pages(store, pages, f"{run}/load")
    got = {(r.page_id, r.position): (r.status, tuple(sorted(r.reasons))) for r in audit.collect()}
    assert got == decide(rows, [])
