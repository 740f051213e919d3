"""Listing, lookup and contents reports over the exported catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase.catalog import Catalog, created_views, drop_views, register_views
from jewelcase.operators import reports
from jewelcase.operators.numbering import number_sorted, sorted_checkpoint
from jewelcase.session import new_work_dir
from jewelcase.sources.tables import read_legacy_cd
from jewelcase.sources.text_export import format_line, header_line

DEFAULT_ARTIST = "Assorted Performers"
DEFAULT_ASIN = "XXDF6UE8NY"

# Shared by the listing SQL below: CDs with at least one disc row and their disc count.
_LISTING_CTE = """
WITH counts AS (
    SELECT rtrim(cd_asin) AS k, count(*) AS disccnt FROM legacy_disc GROUP BY 1
), listing AS (
    SELECT c.asin, c.artist, c.title AS cdtitle, c.label,
           c.low_new_price AS newprice, c.low_used_price AS usedprice,
           CAST(n.disccnt AS BIGINT) AS disccnt
    FROM legacy_cd c JOIN counts n ON rtrim(c.asin) = n.k
)
"""

LIST_CDS_SQL = _LISTING_CTE + """
SELECT * FROM listing
ORDER BY artist NULLS LAST, cdtitle NULLS LAST, asin NULLS LAST
"""


def list_cds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's main listing, ordered by artist, title, ASIN."""
    return reports.list_cds(Catalog.from_export(spark, base_dir))


CD_LOOKUP_SQL = _LISTING_CTE + f"""
SELECT * FROM listing WHERE rtrim(asin) = rtrim('{DEFAULT_ASIN}')
"""


def cd_lookup(spark: SparkSession, base_dir: str, asin: str = DEFAULT_ASIN) -> DataFrame:
    """The listing row of one CD by ASIN."""
    return reports.cd_lookup(Catalog.from_export(spark, base_dir), asin)


CDS_BY_ARTIST_SQL = f"""
SELECT * FROM legacy_cd WHERE artist = '{DEFAULT_ARTIST}'
"""


def cds_by_artist(spark: SparkSession, base_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One artist's CDs by exact name."""
    return reports.cds_by_artist(read_legacy_cd(spark, base_dir), artist)


CDS_WITHOUT_DISCS_SQL = """
SELECT * FROM legacy_cd c
WHERE NOT EXISTS (SELECT 1 FROM legacy_disc d WHERE rtrim(d.cd_asin) = rtrim(c.asin))
"""


def cds_without_discs(spark: SparkSession, base_dir: str) -> DataFrame:
    """CDs the listing hides because no disc row refers to them."""
    return reports.cds_without_discs(Catalog.from_export(spark, base_dir))


CD_DISC_JOIN_SQL = """
SELECT c.*, d.number AS disc_number
FROM legacy_cd c JOIN legacy_disc d ON rtrim(c.asin) = rtrim(d.cd_asin)
"""


def cd_disc_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CD paired with each of its disc rows."""
    return reports.cd_disc_join(Catalog.from_export(spark, base_dir))


CD_DISCS_SQL = """
SELECT c.asin, list_sort(list(DISTINCT d.number)) AS disc_numbers
FROM legacy_cd c JOIN legacy_disc d ON rtrim(c.asin) = rtrim(d.cd_asin)
GROUP BY c.asin
"""


def cd_discs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed CD's distinct disc numbers, ascending."""
    return reports.cd_discs(Catalog.from_export(spark, base_dir))


DISC_TRACKS_SQL = """
WITH discs AS (
    SELECT DISTINCT cd_asin, number FROM legacy_disc d
    WHERE EXISTS (SELECT 1 FROM legacy_cd c WHERE rtrim(c.asin) = rtrim(d.cd_asin))
), tracks AS (
    SELECT DISTINCT rtrim(cd_asin) AS k, disc_number, number, title FROM legacy_track
)
SELECT d.cd_asin, d.number AS disc_number,
       coalesce(list({'number': t.number, 'title': t.title}
                     ORDER BY t.number, t.title NULLS FIRST)
                FILTER (WHERE t.k IS NOT NULL), []) AS tracks
FROM discs d LEFT JOIN tracks t ON t.k = rtrim(d.cd_asin) AND t.disc_number = d.number
GROUP BY d.cd_asin, d.number
"""


def disc_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each disc's distinct tracks ordered by number, then title."""
    return reports.disc_tracks(Catalog.from_export(spark, base_dir))


CD_DETAIL_SQL = """
WITH discs AS (
    SELECT DISTINCT c.asin, rtrim(d.cd_asin) AS k, d.number AS disc_number
    FROM legacy_disc d JOIN legacy_cd c ON rtrim(c.asin) = rtrim(d.cd_asin)
), tracks AS (
    SELECT DISTINCT rtrim(cd_asin) AS k, disc_number, number, title FROM legacy_track
)
SELECT d.asin, d.disc_number, t.number AS track_number, t.title AS track_title
FROM discs d LEFT JOIN tracks t ON t.k = d.k AND t.disc_number = d.disc_number
"""


def cd_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed CD's discs and tracks, one row per (disc, track)."""
    return reports.cd_detail(Catalog.from_export(spark, base_dir))


CD_WITH_DISC_COUNT_SQL = """
WITH counts AS (SELECT rtrim(cd_asin) AS k, count(*) AS disccnt FROM legacy_disc GROUP BY 1)
SELECT c.*, CAST(n.disccnt AS BIGINT) AS disccnt FROM legacy_cd c JOIN counts n ON rtrim(c.asin) = n.k
"""


def cd_with_disc_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing view: every CD with discs, its six columns and disc count."""
    return reports.cd_with_disc_count(Catalog.from_export(spark, base_dir))


def create_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the exported tables and the listing view; list what was created."""
    return created_views(spark, Catalog.from_export(spark, base_dir))


def cd_detail_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed detail report of every listed CD, one text block each."""
    return reports.cd_detail_text(Catalog.from_export(spark, base_dir))


def single_cd_report(spark: SparkSession, base_dir: str, asin: str = DEFAULT_ASIN) -> DataFrame:
    """Print the detail report of one CD as a text file; return its lines."""
    path = f"{new_work_dir(spark, 'cd-report')}/lines"
    lines = reports.single_cd_lines(Catalog.from_export(spark, base_dir), asin)
    lines.orderBy("line_no").select("line").coalesce(1).write.text(path)
    return lines


def drop_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the exported catalog and its listing view, then drop them.

    The view goes first, then track, disc and cd, so nothing is dropped
    while something still depends on it.
    """
    register_views(spark, Catalog.from_export(spark, base_dir))
    return drop_views(spark)


def listing_tsv(catalog: Catalog, out_path: str) -> DataFrame:
    """Write the listing as tab-separated text and return its numbered lines.

    Line 1 is the header, written even when the listing is empty. The sorted
    listing is checkpointed once; the text files are written from those same
    partitions, so part files in name order hold the lines in order.
    """
    spark = catalog.cd.sparkSession
    rows = reports.listing_rows(catalog)
    ordered = sorted_checkpoint(rows.select(*reports.LISTING_COLUMNS), reports.listing_order())
    text = ordered.select(format_line(ordered, reports.LISTING_COLUMNS, pad_asin=True).alias("line"))
    header = spark.createDataFrame([(1, header_line(reports.LISTING_COLUMNS))], "line_no bigint, line string")
    header.select("line").unionByName(text).write.mode("errorifexists").text(out_path)
    result = header.unionByName(number_sorted(text, "line_no", start=2).select("line_no", "line"))
    return result


def listing_tsv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing as numbered tab-separated lines, also written as text."""
    out = new_work_dir(spark, "listing-tsv")
    return listing_tsv(Catalog.from_export(spark, base_dir), out)


LISTING_TSV_EXPORT_SQL = _LISTING_CTE + """
, lines AS (
    SELECT row_number() OVER (ORDER BY artist NULLS LAST, cdtitle NULLS LAST, asin NULLS LAST) + 1 AS line_no,
           concat_ws(chr(9),
               coalesce('''' || rpad(asin, CAST(greatest(10, length(asin)) AS INTEGER), ' ') || '''', 'null'),
               coalesce('''' || artist || '''', 'null'),
               coalesce('''' || cdtitle || '''', 'null'),
               coalesce('''' || label || '''', 'null'),
               coalesce(CAST(newprice AS VARCHAR), 'null'),
               coalesce(CAST(usedprice AS VARCHAR), 'null'),
               coalesce(CAST(disccnt AS VARCHAR), 'null')) AS line
    FROM listing
)
SELECT CAST(1 AS BIGINT) AS line_no, 'ASIN' || chr(9) || 'ARTIST' || chr(9) || 'CDTITLE' || chr(9) || 'LABEL'
       || chr(9) || 'NEWPRICE' || chr(9) || 'USEDPRICE' || chr(9) || 'DISCCNT' AS line
UNION ALL
SELECT CAST(line_no AS BIGINT), line FROM lines
"""


def result_counts(spark: SparkSession, base_dir: str, artist: str = DEFAULT_ARTIST, asin: str = DEFAULT_ASIN) -> DataFrame:
    """How many rows each report returns, one row per report.

    The statistics always return one row, of nulls when nothing matches; a
    CD lookup returns 0 or 1; the text listing has one line more than the
    listing for its header.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from jewelcase.operators import stats

    catalog = Catalog.from_export(spark, base_dir)
    listing = reports.listing_rows(catalog)
    parts = [
        ("list_cds", listing),
        ("cd_lookup", reports.cd_lookup(catalog, asin)),
        ("cd_detail", reports.cd_detail(catalog)),
        ("price_stats", stats.price_stats(catalog.cd)),
        ("artist_price_stats", stats.price_stats(catalog.cd, artist)),
        ("cds_by_artist", reports.cds_by_artist(catalog.cd, artist)),
    ]
    counted = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, df in parts
    ]
    lines = listing.agg((F.count(F.lit(1)) + 1).cast("bigint").alias("rows")).select(
        F.lit("listing_tsv_export").alias("report"), "rows"
    )
    return reduce(DataFrame.unionByName, counted + [lines])


RESULT_COUNTS_SQL = _LISTING_CTE + f"""
SELECT 'list_cds' AS report, CAST(count(*) AS BIGINT) AS rows FROM listing
UNION ALL SELECT 'cd_lookup', count(*) FROM listing WHERE rtrim(asin) = rtrim('{DEFAULT_ASIN}')
UNION ALL SELECT 'cd_detail', count(*) FROM ({CD_DETAIL_SQL})
UNION ALL SELECT 'price_stats', 1
UNION ALL SELECT 'artist_price_stats', 1
UNION ALL SELECT 'cds_by_artist', count(*) FROM legacy_cd WHERE artist = '{DEFAULT_ARTIST}'
UNION ALL SELECT 'listing_tsv_export', count(*) + 1 FROM listing
"""
