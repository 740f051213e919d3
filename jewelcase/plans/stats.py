"""Price statistics and artist summaries of the exported catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase.catalog import Catalog
from jewelcase.operators import stats
from jewelcase.sources.tables import read_legacy_cd

DEFAULT_ARTIST = "Assorted Performers"

# Exact mean in cents truncated toward zero, then back to DECIMAL(6,2).
STATS_COLUMNS = """
    CAST(CAST(sum(CAST(low_new_price * 100 AS BIGINT)) // nullif(count(low_new_price), 0) AS DECIMAL(20,0)) / 100
         AS DECIMAL(6,2)) AS avg_new,
    CAST(CAST(sum(CAST(low_used_price * 100 AS BIGINT)) // nullif(count(low_used_price), 0) AS DECIMAL(20,0)) / 100
         AS DECIMAL(6,2)) AS avg_used,
    min(low_new_price) AS min_new, min(low_used_price) AS min_used,
    max(low_new_price) AS max_new, max(low_used_price) AS max_used
"""

PRICE_STATS_SQL = f"SELECT {STATS_COLUMNS} FROM legacy_cd"


def price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, minimum and maximum of all stored new and used prices."""
    return stats.price_stats(read_legacy_cd(spark, base_dir))


ARTIST_PRICE_STATS_SQL = f"SELECT {STATS_COLUMNS} FROM legacy_cd WHERE artist = '{DEFAULT_ARTIST}'"


def artist_price_stats(spark: SparkSession, base_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The price summary of one artist, matched exactly."""
    return stats.price_stats(read_legacy_cd(spark, base_dir), artist)


PRICE_STATS_BY_ARTIST_SQL = f"""
SELECT artist, {STATS_COLUMNS} FROM legacy_cd WHERE artist IS NOT NULL GROUP BY artist
"""


def price_stats_by_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price summary of every artist in one pass."""
    return stats.price_stats_by_artist(read_legacy_cd(spark, base_dir))


ARTIST_CATALOG_SUMMARY_SQL = """
WITH discs AS (SELECT DISTINCT rtrim(cd_asin) AS k, number FROM legacy_disc),
tracks AS (SELECT DISTINCT rtrim(cd_asin) AS k, disc_number, title, number FROM legacy_track),
per_cd AS (
    SELECT d.k, count(DISTINCT d.number) AS discs,
           count(t.k) AS tracks
    FROM discs d LEFT JOIN tracks t ON t.k = d.k AND t.disc_number = d.number
    GROUP BY d.k
)
SELECT c.artist, count(*) AS cds, CAST(coalesce(sum(p.discs), 0) AS BIGINT) AS discs,
       CAST(coalesce(sum(p.tracks), 0) AS BIGINT) AS tracks,
       min(c.low_new_price) AS min_new, max(c.low_new_price) AS max_new
FROM legacy_cd c LEFT JOIN per_cd p ON p.k = rtrim(c.asin)
WHERE c.artist IS NOT NULL
GROUP BY c.artist
"""


def artist_catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each artist's CDs, discs, tracks and new-price range."""
    return stats.artist_catalog_summary(Catalog.from_export(spark, base_dir))


def artist_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists stored under spellings differing only in case or padding."""
    return stats.artist_name_variants(read_legacy_cd(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of stored new and used prices."""
    return stats.approx_price_quantiles(read_legacy_cd(spark, base_dir))
