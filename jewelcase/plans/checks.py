"""Audits of the exported catalog against the catalog's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase.catalog import Catalog
from jewelcase.operators import checks
from jewelcase.session import new_work_dir
from jewelcase.sources.tables import read_legacy_cd, read_legacy_disc, read_legacy_track

CHECK_REQUIRED_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'cd' AS table_name, col AS column_name, asin, CAST(NULL AS INTEGER) AS disc_number,
           CAST(NULL AS INTEGER) AS track_number, CAST(NULL AS VARCHAR) AS track_title
    FROM legacy_cd, (VALUES ('asin'), ('artist'), ('label'), ('title'), ('low_used_price'), ('low_new_price')) v(col)
    WHERE (col = 'asin' AND (asin IS NULL OR asin = ''))
       OR (col = 'artist' AND (artist IS NULL OR artist = ''))
       OR (col = 'label' AND (label IS NULL OR label = ''))
       OR (col = 'title' AND (title IS NULL OR title = ''))
       OR (col = 'low_used_price' AND low_used_price IS NULL)
       OR (col = 'low_new_price' AND low_new_price IS NULL)
    UNION ALL
    SELECT 'disc', col, cd_asin, number, NULL, NULL
    FROM legacy_disc, (VALUES ('cd_asin'), ('number')) v(col)
    WHERE (col = 'cd_asin' AND (cd_asin IS NULL OR cd_asin = '')) OR (col = 'number' AND number IS NULL)
    UNION ALL
    SELECT 'track', col, cd_asin, disc_number, number, title
    FROM legacy_track, (VALUES ('cd_asin'), ('disc_number'), ('title'), ('number')) v(col)
    WHERE (col = 'cd_asin' AND (cd_asin IS NULL OR cd_asin = ''))
       OR (col = 'disc_number' AND disc_number IS NULL)
       OR (col = 'title' AND (title IS NULL OR title = ''))
       OR (col = 'number' AND number IS NULL)
)
"""


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows with a missing or empty required field."""
    return checks.required_violations(Catalog.from_export(spark, base_dir))


CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'cd' AS table_name, 'asin' AS column_name, asin, CAST(NULL AS INTEGER) AS disc_number,
           CAST(NULL AS INTEGER) AS track_number, CAST(NULL AS VARCHAR) AS track_title,
           CAST(length(rtrim(asin)) AS INTEGER) AS length
    FROM legacy_cd WHERE length(rtrim(asin)) > 10
    UNION ALL SELECT 'cd', 'artist', asin, NULL, NULL, NULL, length(artist) FROM legacy_cd WHERE length(artist) > 100
    UNION ALL SELECT 'cd', 'label', asin, NULL, NULL, NULL, length(label) FROM legacy_cd WHERE length(label) > 100
    UNION ALL SELECT 'cd', 'title', asin, NULL, NULL, NULL, length(title) FROM legacy_cd WHERE length(title) > 100
    UNION ALL SELECT 'disc', 'cd_asin', cd_asin, number, NULL, NULL, length(rtrim(cd_asin))
        FROM legacy_disc WHERE length(rtrim(cd_asin)) > 10
    UNION ALL SELECT 'track', 'cd_asin', cd_asin, disc_number, number, title, length(rtrim(cd_asin))
        FROM legacy_track WHERE length(rtrim(cd_asin)) > 10
    UNION ALL SELECT 'track', 'title', cd_asin, disc_number, number, title, length(title)
        FROM legacy_track WHERE length(title) > 100
)
"""


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values longer than their declared type allows."""
    return checks.domain_violations(Catalog.from_export(spark, base_dir))


CHECK_PRICES_SQL = """
SELECT asin, low_used_price, low_new_price FROM legacy_cd WHERE low_used_price < 0 OR low_new_price < 0
"""


def check_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """CDs with a negative stored price."""
    return checks.negative_prices(read_legacy_cd(spark, base_dir))


CHECK_DISC_NUMBER_SQL = """
SELECT cd_asin, number, count(*) AS occurrences FROM legacy_disc WHERE number <= 0 GROUP BY 1, 2
"""


def check_disc_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discs whose number is not positive."""
    return checks.nonpositive_disc_numbers(read_legacy_disc(spark, base_dir))


CHECK_TRACK_NUMBER_SQL = """
SELECT cd_asin, disc_number, title, number, count(*) AS occurrences
FROM legacy_track WHERE number <= 0 GROUP BY 1, 2, 3, 4
"""


def check_track_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks whose number is not positive."""
    return checks.nonpositive_track_numbers(read_legacy_track(spark, base_dir))


PK_CD_SQL = """
SELECT rtrim(asin) AS asin, count(*) AS occurrences, list_sort(list(DISTINCT asin)) AS stored_as
FROM legacy_cd GROUP BY 1 HAVING count(*) > 1
"""


def pk_cd(spark: SparkSession, base_dir: str) -> DataFrame:
    """CD keys stored more than once once trailing spaces are ignored."""
    return checks.duplicate_cd_keys(read_legacy_cd(spark, base_dir))


PK_DISC_DUPLICATES_SQL = """
SELECT rtrim(cd_asin) AS cd_asin, number, count(*) AS occurrences
FROM legacy_disc GROUP BY 1, 2 HAVING count(*) > 1
"""


def pk_disc_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disc keys stored more than once."""
    return checks.duplicate_disc_keys(read_legacy_disc(spark, base_dir))


PK_TRACK_DUPLICATES_SQL = """
SELECT rtrim(cd_asin) AS cd_asin, disc_number, title, number, count(*) AS occurrences
FROM legacy_track WHERE title IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


def pk_track_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track keys stored more than once."""
    return checks.duplicate_track_keys(read_legacy_track(spark, base_dir))


FK_DISC_ORPHANS_SQL = """
SELECT cd_asin, number, count(*) AS occurrences FROM legacy_disc d
WHERE NOT EXISTS (SELECT 1 FROM legacy_cd c WHERE rtrim(c.asin) = rtrim(d.cd_asin))
GROUP BY 1, 2
"""


def fk_disc_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discs whose CD is not in the catalog."""
    return checks.disc_orphans(Catalog.from_export(spark, base_dir))


FK_TRACK_ORPHANS_SQL = """
SELECT cd_asin, disc_number, count(*) AS tracks FROM legacy_track t
WHERE NOT EXISTS (SELECT 1 FROM legacy_disc d WHERE rtrim(d.cd_asin) = rtrim(t.cd_asin) AND d.number = t.disc_number)
GROUP BY 1, 2
"""


def fk_track_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks whose disc is not in the catalog."""
    return checks.track_orphans(Catalog.from_export(spark, base_dir))


def audit_catalog(catalog: Catalog, quarantine_dir: str) -> DataFrame:
    """Check every rule at once and count the rows breaking each.

    Offending rows are written to ``<quarantine_dir>/<table>``, partitioned
    by rule, one folder per rule; the counts are then read from those
    folders, so the tables are scanned once.
    """
    spark = catalog.cd.sparkSession
    flagged = checks.flag_rows(catalog)
    written = {}
    for table, df in flagged.items():
        path = f"{quarantine_dir}/{table}"
        q = checks.quarantine(df, table)
        q.write.mode("errorifexists").partitionBy("rule").parquet(path)
        written[table] = spark.read.schema(q.schema).parquet(path)
    return checks.violation_counts(written)


CATALOG_VIOLATIONS_SQL = """
WITH cdk AS (SELECT DISTINCT rtrim(asin) AS k FROM legacy_cd),
dk AS (SELECT rtrim(cd_asin) AS k, number, count(*) AS n FROM legacy_disc GROUP BY 1, 2),
tk AS (SELECT rtrim(cd_asin) AS k, disc_number, title, number, count(*) AS n
       FROM legacy_track WHERE title IS NOT NULL GROUP BY 1, 2, 3, 4),
counts AS (
    SELECT 'required' AS rule, 'cd' AS table_name, count(*) AS rows FROM legacy_cd
      WHERE asin IS NULL OR asin = '' OR artist IS NULL OR artist = '' OR label IS NULL OR label = ''
         OR title IS NULL OR title = '' OR low_used_price IS NULL OR low_new_price IS NULL
    UNION ALL SELECT 'domain', 'cd', count(*) FROM legacy_cd
      WHERE length(rtrim(asin)) > 10 OR length(artist) > 100 OR length(label) > 100 OR length(title) > 100
    UNION ALL SELECT 'price', 'cd', count(*) FROM legacy_cd WHERE low_used_price < 0 OR low_new_price < 0
    UNION ALL SELECT 'required', 'disc', count(*) FROM legacy_disc WHERE cd_asin IS NULL OR cd_asin = '' OR number IS NULL
    UNION ALL SELECT 'domain', 'disc', count(*) FROM legacy_disc WHERE length(rtrim(cd_asin)) > 10
    UNION ALL SELECT 'disc_number', 'disc', count(*) FROM legacy_disc WHERE number <= 0
    UNION ALL SELECT 'disc_key', 'disc', count(*) FROM legacy_disc d
      JOIN dk ON dk.k = rtrim(d.cd_asin) AND dk.number = d.number WHERE dk.n > 1
    UNION ALL SELECT 'disc_orphan', 'disc', count(*) FROM legacy_disc d
      WHERE NOT EXISTS (SELECT 1 FROM cdk WHERE cdk.k = rtrim(d.cd_asin))
    UNION ALL SELECT 'required', 'track', count(*) FROM legacy_track
      WHERE cd_asin IS NULL OR cd_asin = '' OR disc_number IS NULL OR title IS NULL OR title = '' OR number IS NULL
    UNION ALL SELECT 'domain', 'track', count(*) FROM legacy_track
      WHERE length(rtrim(cd_asin)) > 10 OR length(title) > 100
    UNION ALL SELECT 'track_number', 'track', count(*) FROM legacy_track WHERE number <= 0
    UNION ALL SELECT 'track_key', 'track', count(*) FROM legacy_track t
      JOIN tk ON tk.k = rtrim(t.cd_asin) AND tk.disc_number = t.disc_number AND tk.title = t.title
             AND tk.number = t.number WHERE tk.n > 1
    UNION ALL SELECT 'track_orphan', 'track', count(*) FROM legacy_track t
      WHERE NOT EXISTS (SELECT 1 FROM legacy_disc d WHERE rtrim(d.cd_asin) = rtrim(t.cd_asin) AND d.number = t.disc_number)
)
SELECT rule, table_name, CAST(rows AS BIGINT) AS rows FROM counts
"""


def catalog_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each rule, per rule and table, with quarantine tables."""
    return audit_catalog(Catalog.from_export(spark, base_dir), new_work_dir(spark, "quarantine"))
