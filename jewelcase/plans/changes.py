"""Price changes and deletes applied to the exported catalog.

Each job starts a versioned store whose first version is the exported
tables (adopted in place, not copied), applies its change, and publishes
the result as a new version together with its request audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.functions.money import from_cents
from jewelcase.operators import deletes, prices
from jewelcase.session import new_work_dir, write_partitioned
from jewelcase.sources.tables import read_delete_requests, read_legacy_cd, read_price_feed

DEFAULT_CUT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

def write_fold(folded: DataFrame, path: str) -> tuple[str, str]:
    """Write the fold output once, split by kind; return (cd, audit) folders.

    The CD folder's files hold the six catalog columns (plus empty request
    columns), so it is directly a version's cd table.
    """
    shaped = folded.select(
        "kind",
        "request_id",
        "asin",
        "artist",
        "label",
        "title",
        "status",
        from_cents("used_cents").alias("low_used_price"),
        from_cents("new_cents").alias("low_new_price"),
    )
    write_partitioned(shaped, path, "kind", ["cd", "request"])
    return f"{path}/kind=cd", path


def read_audit(spark: SparkSession, fold_path: str) -> DataFrame:
    """The request rows of a written fold (empty when there were none)."""
    raw = spark.read.schema(
        "request_id bigint, asin string, status string, low_new_price decimal(6,2),"
        " low_used_price decimal(6,2), kind string"
    ).parquet(fold_path)
    return raw.where(F.col("kind") == "request").select(
        "request_id",
        "asin",
        "status",
        F.col("low_new_price").alias("new_price"),
        F.col("low_used_price").alias("used_price"),
    )


def apply_price_feed(store: CatalogStore, feed: DataFrame, work_dir: str) -> DataFrame:
    """Replay ``feed`` on the store's current CDs; publish; return the audit."""
    folded = prices.replay_events(store.read().cd, prices.price_events(feed))
    cd_path, fold_path = write_fold(folded, work_dir)
    store.publish(keep=("disc", "track"), paths={"cd": cd_path})
    return read_audit(store.spark, fold_path)


def _replay(spark: SparkSession, base_dir: str) -> tuple[CatalogStore, DataFrame]:
    work = new_work_dir(spark, "price-replay")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    audit = apply_price_feed(store, read_price_feed(spark, base_dir), f"{work}/fold")
    return store, audit


def replay_price_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CD table after the whole price feed, each step rescaling the used price."""
    store, _ = _replay(spark, base_dir)
    return store.read(refresh=False).cd


def price_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every distinct price request during the replay."""
    _, audit = _replay(spark, base_dir)
    return audit


def price_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct price requests per outcome, zero counts included."""
    _, audit = _replay(spark, base_dir)
    return prices.status_counts(audit)


def price_replay_resume(spark: SparkSession, base_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Replay in two runs split at ``cut``; the second resumes from the stored first.

    Run two skips every request id the first run's audit already holds, so a
    request is never applied twice even if the runs overlap.
    """
    work = new_work_dir(spark, "price-resume")
    feed = read_price_feed(spark, base_dir)
    cut_ts = F.timestamp_micros(F.lit(int(cut.timestamp() * 1_000_000)))
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    first_audit = apply_price_feed(store, feed.where(F.col("requested_at") < cut_ts), f"{work}/run1")
    # A fresh store object: run two knows only what run one stored.
    resumed = CatalogStore(spark, f"{work}/catalog")
    rest = feed.where(F.col("requested_at") >= cut_ts).join(
        first_audit.select("request_id"), "request_id", "left_anti"
    )
    apply_price_feed(resumed, rest, f"{work}/run2")
    return resumed.read(refresh=False).cd


def price_request_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request taken alone against the stored prices."""
    return prices.preview_requests(read_legacy_cd(spark, base_dir), read_price_feed(spark, base_dir))


def late_price_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price requests that arrived more than a day after they were made."""
    return prices.late_requests(read_price_feed(spark, base_dir))


def approx_distinct_repriced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ASINs requested per UTC day."""
    return prices.approx_distinct_cds_per_day(read_price_feed(spark, base_dir))


def top_repriced_cds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 CDs with most valid price requests, ties at the cut kept."""
    return prices.top_repriced(read_legacy_cd(spark, base_dir), read_price_feed(spark, base_dir), 20)


def frozen_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """CDs that can't be repriced any more because their new price became 0."""
    return prices.frozen_prices(read_legacy_cd(spark, base_dir), read_price_feed(spark, base_dir))


FROZEN_PRICES_SQL = """
WITH feed AS (SELECT DISTINCT request_id, rtrim(asin, ' ') AS k, new_price, requested_at FROM price_feed),
frozen AS (
  SELECT c.asin, rtrim(c.asin, ' ') AS k, z.request_id, z.requested_at
  FROM legacy_cd c LEFT JOIN (
    SELECT * FROM feed WHERE new_price = 0 QUALIFY row_number() OVER (PARTITION BY k ORDER BY requested_at, request_id) = 1
  ) z ON z.k = rtrim(c.asin, ' ') AND coalesce(c.low_new_price, 1) <> 0
  WHERE c.low_new_price = 0 OR z.request_id IS NOT NULL
)
SELECT asin, f.request_id, f.requested_at AS frozen_at, count(w.request_id) AS lost,
  CAST(arg_max(w.new_price, (w.requested_at, w.request_id)) AS DECIMAL(6,2)) AS wanted_price
FROM frozen f LEFT JOIN feed w ON w.k = f.k AND w.new_price > 0 AND w.new_price <= 9999.99
  AND (f.request_id IS NULL OR (w.requested_at, w.request_id) > (f.requested_at, f.request_id))
GROUP BY ALL
"""


def _deleted(spark: SparkSession, base_dir: str) -> tuple[CatalogStore, DataFrame]:
    work = new_work_dir(spark, "delete")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    catalog = store.read()
    requests = read_delete_requests(spark, base_dir)
    audit_path = f"{work}/audit"
    deletes.delete_audit(catalog, requests).write.mode("errorifexists").parquet(audit_path)
    store.publish(deletes.delete_cds(catalog, requests))
    return store, spark.read.parquet(audit_path)


def delete_cds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CD table after the delete requests; tables and audit are published."""
    store, _ = _deleted(spark, base_dir)
    return store.read(refresh=False).cd


def delete_cascade_discs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disc rows left after the cascade of the delete requests."""
    catalog = Catalog.from_export(spark, base_dir)
    return deletes.delete_cds(catalog, read_delete_requests(spark, base_dir)).disc


def delete_cascade_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track rows left after the cascade of the delete requests."""
    catalog = Catalog.from_export(spark, base_dir)
    return deletes.delete_cds(catalog, read_delete_requests(spark, base_dir)).track


def delete_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every distinct delete request."""
    return deletes.delete_audit(Catalog.from_export(spark, base_dir), read_delete_requests(spark, base_dir))


def catalog_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes and price requests applied together in request-time order.

    Both feeds become events of one fold, so a price request after a CD's
    delete is ``not_found``. The cascade removes the deleted CDs' discs and
    tracks, and cd, disc and track are published as one version.
    """
    work = new_work_dir(spark, "changes")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    catalog = store.read()
    price_feed = read_price_feed(spark, base_dir)
    delete_requests = read_delete_requests(spark, base_dir)
    events = prices.price_events(price_feed).unionByName(prices.delete_events(delete_requests))
    folded = prices.replay_events(catalog.cd, events)
    cd_path, _ = write_fold(folded, f"{work}/fold")
    keys = deletes.deleted_keys(catalog.cd, delete_requests)
    store.publish(
        Catalog(
            catalog.cd,
            deletes.without_keys(catalog.disc, "cd_asin", keys),
            deletes.without_keys(catalog.track, "cd_asin", keys),
        ),
        paths={"cd": cd_path},
    )
    return store.read(refresh=False).cd


DELETE_CDS_SQL = """
SELECT * FROM legacy_cd c WHERE NOT EXISTS (
    SELECT 1 FROM delete_requests r WHERE rtrim(r.asin) = rtrim(c.asin))
"""

_DELETED_KEYS = """
WITH deleted AS (
    SELECT DISTINCT rtrim(c.asin) AS k FROM legacy_cd c
    WHERE EXISTS (SELECT 1 FROM delete_requests r WHERE rtrim(r.asin) = rtrim(c.asin))
)
"""

DELETE_CASCADE_DISCS_SQL = _DELETED_KEYS + """
SELECT d.cd_asin, d.number FROM legacy_disc d WHERE rtrim(d.cd_asin) NOT IN (SELECT k FROM deleted)
"""

DELETE_CASCADE_TRACKS_SQL = _DELETED_KEYS + """
SELECT t.* FROM legacy_track t WHERE rtrim(t.cd_asin) NOT IN (SELECT k FROM deleted)
"""

DELETE_AUDIT_SQL = """
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM delete_requests),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY rtrim(r.asin) ORDER BY r.requested_at, r.request_id) AS rn,
           EXISTS (SELECT 1 FROM legacy_cd c WHERE rtrim(c.asin) = rtrim(r.asin)) AS known
    FROM reqs r
),
discs AS (SELECT rtrim(cd_asin) AS k, count(*) AS n FROM legacy_disc GROUP BY 1),
tracks AS (SELECT rtrim(cd_asin) AS k, count(*) AS n FROM legacy_track GROUP BY 1)
SELECT r.request_id, r.asin,
       CASE WHEN r.asin IS NOT NULL AND r.known AND r.rn = 1 THEN 'deleted' ELSE 'not_found' END AS status,
       CAST(CASE WHEN r.asin IS NOT NULL AND r.known AND r.rn = 1 THEN coalesce(d.n, 0) ELSE 0 END AS BIGINT) AS discs,
       CAST(CASE WHEN r.asin IS NOT NULL AND r.known AND r.rn = 1 THEN coalesce(t.n, 0) ELSE 0 END AS BIGINT) AS tracks
FROM ranked r LEFT JOIN discs d ON d.k = rtrim(r.asin) LEFT JOIN tracks t ON t.k = rtrim(r.asin)
"""

LATE_PRICE_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) request_id, asin, requested_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM price_feed
WHERE epoch_us(received_at) - epoch_us(requested_at) > 86400000000
"""

TOP_REPRICED_CDS_SQL = """
WITH counts AS (
    SELECT rtrim(asin) AS k, count(DISTINCT request_id) AS requests FROM price_feed
    WHERE new_price IS NOT NULL AND new_price >= 0 AND new_price <= 9999.99
    GROUP BY 1
), ranked AS (
    SELECT c.asin, c.artist, c.title, n.requests,
           CAST(rank() OVER (ORDER BY n.requests DESC) AS INTEGER) AS rank
    FROM legacy_cd c JOIN counts n ON n.k = rtrim(c.asin)
)
SELECT * FROM ranked WHERE rank <= 20
"""

DAILY_PRICE_REQUESTS_SQL = """
SELECT asin, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE new_price IS NOT NULL AND new_price BETWEEN 0 AND 9999.99) AS valid
FROM price_feed GROUP BY 1, 2
"""

PRICE_REQUEST_PREVIEW_SQL = """
WITH reqs AS (SELECT DISTINCT ON (request_id) request_id, asin, CAST(new_price * 100 AS BIGINT) AS q FROM price_feed),
cds AS (SELECT rtrim(asin) AS k, CAST(low_new_price * 100 AS BIGINT) AS p, CAST(low_used_price * 100 AS BIGINT) AS u
        FROM legacy_cd),
joined AS (
    SELECT r.request_id, r.asin, r.q, c.k, c.p, c.u,
           CASE WHEN c.p IS NOT NULL AND c.p <> 0 AND c.u IS NOT NULL THEN (c.u * r.q) // c.p END AS nu
    FROM reqs r LEFT JOIN cds c ON c.k = rtrim(r.asin)
),
decided AS (
    SELECT *, CASE
        WHEN k IS NULL THEN 'not_found'
        WHEN q IS NULL OR q < 0 OR q > 999999 THEN 'rejected'
        WHEN p IS NOT NULL AND q = p THEN 'unchanged'
        WHEN p IS NULL THEN 'updated'
        WHEN p = 0 THEN 'rejected'
        WHEN u IS NULL THEN 'updated'
        WHEN abs(nu) > 999999 THEN 'rejected'
        ELSE 'updated' END AS status
    FROM joined
)
SELECT request_id, asin, status,
       CAST(CASE WHEN status = 'not_found' THEN NULL WHEN status = 'updated' THEN q ELSE p END / 100 AS DECIMAL(6,2)) AS new_price,
       CAST(CASE WHEN status = 'not_found' THEN NULL
                 WHEN status = 'updated' AND p IS NOT NULL AND u IS NOT NULL THEN nu ELSE u END / 100 AS DECIMAL(6,2)) AS used_price
FROM decided
"""


def _replay_sql(order_column: str) -> str:
    """A recursive replay: step n of a CD applies its n-th distinct request."""
    return f"""
WITH RECURSIVE
reqs AS MATERIALIZED (
    SELECT DISTINCT ON (request_id) request_id, asin, CAST(new_price * 100 AS BIGINT) AS q, {order_column} AS at
    FROM price_feed
),
cds AS MATERIALIZED (
    SELECT rtrim(asin) AS k, asin, artist, label, title,
           CAST(low_new_price * 100 AS BIGINT) AS p, CAST(low_used_price * 100 AS BIGINT) AS u
    FROM legacy_cd
),
seq AS MATERIALIZED (
    SELECT r.request_id, r.asin, r.q, c.k,
           row_number() OVER (PARTITION BY c.k ORDER BY r.at, r.request_id) AS n
    FROM reqs r JOIN cds c ON c.k = rtrim(r.asin)
),
steps(k, n, p, u, status, request_id, asin) AS (
    SELECT k, CAST(0 AS BIGINT), p, u, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM cds
    UNION ALL
    SELECT k, n, CASE WHEN status = 'updated' THEN q ELSE p END,
           CASE WHEN status = 'updated' AND p IS NOT NULL AND u IS NOT NULL THEN nu ELSE u END,
           status, request_id, asin
    FROM (
        SELECT *, CASE
                   WHEN q IS NULL OR q < 0 OR q > 999999 THEN 'rejected'
                   WHEN p IS NOT NULL AND q = p THEN 'unchanged'
                   WHEN p IS NULL THEN 'updated'
                   WHEN p = 0 THEN 'rejected'
                   WHEN u IS NULL THEN 'updated'
                   WHEN abs(nu) > 999999 THEN 'rejected'
                   ELSE 'updated'
               END AS status
        FROM (
            SELECT s.k, s.n, s.q, st.p, st.u, s.request_id, s.asin,
                   CASE WHEN st.p IS NOT NULL AND st.p <> 0 AND st.u IS NOT NULL AND s.q IS NOT NULL
                        THEN (st.u * s.q) // st.p END AS nu
            FROM steps st JOIN seq s ON s.k = st.k AND s.n = st.n + 1
        )
    )
),
final AS (
    SELECT k, arg_max(p, n) AS p, arg_max(u, n) AS u FROM steps GROUP BY k
),
result_cd AS (
    SELECT c.asin, c.artist, c.label, c.title,
           CAST(f.u / 100 AS DECIMAL(6,2)) AS low_used_price,
           CAST(f.p / 100 AS DECIMAL(6,2)) AS low_new_price
    FROM cds c JOIN final f ON f.k = c.k
),
audit AS (
    SELECT request_id, asin, status,
           CAST(p / 100 AS DECIMAL(6,2)) AS new_price, CAST(u / 100 AS DECIMAL(6,2)) AS used_price
    FROM steps WHERE request_id IS NOT NULL
    UNION ALL
    SELECT request_id, asin, 'not_found', NULL, NULL FROM reqs r
    WHERE NOT EXISTS (SELECT 1 FROM cds c WHERE c.k = rtrim(r.asin))
)
"""


REPLAY_PRICE_UPDATES_SQL = _replay_sql("requested_at") + "SELECT * FROM result_cd"
PRICE_REPLAY_RESUME_SQL = REPLAY_PRICE_UPDATES_SQL
PRICE_FEED_STREAM_SQL = _replay_sql("received_at") + "SELECT * FROM result_cd"
PRICE_CHANGE_AUDIT_SQL = _replay_sql("requested_at") + "SELECT * FROM audit"
PRICE_CHANGE_SUMMARY_SQL = _replay_sql("requested_at") + """
SELECT s.status, CAST(count(a.request_id) AS BIGINT) AS requests
FROM (VALUES ('updated'), ('unchanged'), ('rejected'), ('not_found')) s(status)
LEFT JOIN audit a ON a.status = s.status
GROUP BY s.status
"""
# Deletes remove CDs for good, so the final table is the full price replay
# without the CDs some delete request names.
CATALOG_AFTER_CHANGES_SQL = _replay_sql("requested_at") + """
SELECT * FROM result_cd c
WHERE NOT EXISTS (SELECT 1 FROM delete_requests d WHERE rtrim(d.asin) = rtrim(c.asin))
"""
