import duckdb
import pytest
from oracle import assert_matches_sql

from jewelcase.operators.prices import price_step
from jewelcase.plans import changes

CASES = [
    ("delete_cds", changes.delete_cds, changes.DELETE_CDS_SQL),
    ("delete_cascade_discs", changes.delete_cascade_discs, changes.DELETE_CASCADE_DISCS_SQL),
    ("delete_cascade_tracks", changes.delete_cascade_tracks, changes.DELETE_CASCADE_TRACKS_SQL),
    ("delete_audit", changes.delete_audit, changes.DELETE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delete_matches_sql(spark, name, job, sql, scale):
    from conftest import DATA_DIR

    base = f"{DATA_DIR}/{scale}"
    assert_matches_sql(job(spark, base), base, sql)


def test_changes_together_match_brute_force(spark, sf01):
    con = duckdb.connect()
    cds = con.execute(
        f"select asin, cast(low_new_price*100 as bigint), cast(low_used_price*100 as bigint) from '{sf01}/legacy_cd.parquet'"
    ).fetchall()
    prices = con.execute(
        f"select distinct on (request_id) request_id, asin, cast(new_price*100 as bigint), requested_at, 'p' from '{sf01}/price_feed.parquet'"
    ).fetchall()
    deletes = con.execute(
        f"select distinct on (request_id) request_id, asin, null, requested_at, 'd' from '{sf01}/delete_requests.parquet'"
    ).fetchall()
    state = {a.rstrip(" "): [p, u] for a, p, u in cds}
    for rid, asin, q, _, kind in sorted(prices + deletes, key=lambda r: (r[3], r[0], r[4])):
        k = None if asin is None else asin.rstrip(" ")
        if k not in state:
            continue
        if kind == "d":
            del state[k]
        else:
            _, state[k][0], state[k][1] = price_step(state[k][0], state[k][1], q)
    got = {
        r.asin.rstrip(" "): [None if r.low_new_price is None else int(r.low_new_price * 100),
                             None if r.low_used_price is None else int(r.low_used_price * 100)]
        for r in changes.catalog_after_changes(spark, sf01).collect()
    }
    assert got == state
