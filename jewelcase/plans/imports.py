"""Moving the exported catalog: into tables that keep every rule, or into documents for another installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jewelcase.catalog import Catalog, CatalogStore
from jewelcase.operators import xml_export
from jewelcase.operators.catalog_import import judge_cds, mark_imported
from jewelcase.session import new_work_dir, write_partitioned
from jewelcase.sources.tables import table_path

LEGACY_CATALOG_IMPORT_SQL = """
WITH d AS (SELECT rtrim(cd_asin) AS k, *, count(*) OVER (PARTITION BY rtrim(cd_asin), number) AS n FROM legacy_disc),
t AS (SELECT rtrim(cd_asin) AS k, *, count(*) OVER (PARTITION BY rtrim(cd_asin), disc_number, title, number) AS n
      FROM legacy_track),
rules AS (
    SELECT rtrim(asin) AS k, unnest([
        CASE WHEN asin = '' OR coalesce(artist, '') = '' OR coalesce(label, '') = '' OR coalesce(title, '') = ''
                  OR low_used_price IS NULL OR low_new_price IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(asin)) > 10 OR length(artist) > 100 OR length(label) > 100 OR length(title) > 100
             THEN 'domain' END,
        CASE WHEN low_used_price < 0 OR low_new_price < 0 THEN 'price' END]) AS rule FROM legacy_cd
    UNION ALL
    SELECT k, unnest([
        CASE WHEN cd_asin = '' OR number IS NULL THEN 'required' END, CASE WHEN length(k) > 10 THEN 'domain' END,
        CASE WHEN number <= 0 THEN 'disc_number' END, CASE WHEN n > 1 THEN 'disc_key' END]) FROM d
    UNION ALL
    SELECT k, unnest([
        CASE WHEN cd_asin = '' OR disc_number IS NULL OR number IS NULL OR coalesce(title, '') = '' THEN 'required' END,
        CASE WHEN length(k) > 10 OR length(title) > 100 THEN 'domain' END,
        CASE WHEN number <= 0 THEN 'track_number' END,
        CASE WHEN n > 1 AND title IS NOT NULL THEN 'track_key' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.k = t.k AND d.number = t.disc_number) THEN 'track_orphan' END])
    FROM t
),
broken AS (SELECT k, list_sort(list(DISTINCT rule)) AS rules FROM rules WHERE rule IS NOT NULL GROUP BY k)
SELECT c.asin, b.k IS NULL AS accepted, coalesce(b.rules, []) AS broken,
       CASE WHEN b.k IS NULL THEN (SELECT count(*) FROM d WHERE d.k = rtrim(c.asin)) ELSE 0 END AS discs,
       CASE WHEN b.k IS NULL THEN (SELECT count(*) FROM t WHERE t.k = rtrim(c.asin)) ELSE 0 END AS tracks
FROM legacy_cd c LEFT JOIN broken b ON b.k = rtrim(c.asin)
"""


def import_catalog(store: CatalogStore, catalog: Catalog, work_dir: str) -> DataFrame:
    """Publish the CDs of ``catalog`` that keep every rule, with their discs and tracks; return the outcome per CD.

    Under ``work_dir``, each table's folder ``accepted=true`` holds the rows that
    moved and ``accepted=false`` the quarantined ones.
    """
    spark = store.spark
    judged = judge_cds(catalog)
    write_partitioned(judged, f"{work_dir}/cd", "accepted", ["true", "false"])
    judged = spark.read.schema(judged.schema).parquet(f"{work_dir}/cd")
    for table in ("disc", "track"):
        marked = mark_imported(catalog.table(table), judged)
        write_partitioned(marked, f"{work_dir}/{table}", "accepted", ["true", "false"])
    store.publish(paths={t: f"{work_dir}/{t}/accepted=true" for t in ("cd", "disc", "track")})
    return judged.select("asin", "accepted", "broken", "discs", "tracks")


def legacy_catalog_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the exported catalog into a new store; every CD with its outcome."""
    work = new_work_dir(spark, "import")
    return import_catalog(CatalogStore(spark, f"{work}/catalog"), Catalog.from_export(spark, base_dir), f"{work}/import")


def _escaped(column: str) -> str:
    """SQL for a column's text as it stands in a document."""
    return f"replace(replace(replace(replace({column}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#13;')"


CATALOG_XML_EXPORT_SQL = f"""
WITH ok AS (SELECT rtrim(asin) AS k FROM ({LEGACY_CATALOG_IMPORT_SQL}) WHERE accepted),
t AS (
    SELECT rtrim(cd_asin) AS k, disc_number,
           string_agg('<Track Number="' || number || '">' || {_escaped("title")} || '</Track>', '' ORDER BY number, title) AS x,
           bool_or(regexp_matches(title, '{xml_export.FORBIDDEN}')) AS forbidden
    FROM legacy_track GROUP BY ALL
),
d AS (
    SELECT rtrim(d.cd_asin) AS k, count(*) AS n, count(t.x) AS with_tracks, bool_or(t.forbidden) AS forbidden,
           string_agg('<Disc Number="' || d.number || '">' || t.x || '</Disc>', '' ORDER BY d.number) AS x
    FROM legacy_disc d LEFT JOIN t ON t.k = rtrim(d.cd_asin) AND t.disc_number = d.number GROUP BY ALL
)
SELECT asin, '<Item><ASIN>' || rtrim({_escaped("asin")}, ' ') || '</ASIN><ItemAttributes><Artist>' || {_escaped("artist")}
    || '</Artist><Label>' || {_escaped("label")} || '</Label><NumberOfDiscs>' || d.n || '</NumberOfDiscs><Title>'
    || {_escaped("title")} || '</Title></ItemAttributes><OfferSummary><LowestNewPrice><Amount>'
    || CAST(low_new_price * 100 AS BIGINT) || '</Amount></LowestNewPrice><LowestUsedPrice><Amount>'
    || CAST(low_used_price * 100 AS BIGINT) || '</Amount></LowestUsedPrice></OfferSummary><Tracks>' || d.x
    || '</Tracks></Item>' AS item
FROM legacy_cd c JOIN ok ON ok.k = rtrim(c.asin) JOIN d ON d.k = ok.k
WHERE d.n = d.with_tracks AND NOT d.forbidden AND NOT regexp_matches(asin || artist || label || title, '{xml_export.FORBIDDEN}')
"""


def export_documents(catalog: Catalog, out_dir: str) -> DataFrame:
    """Write a catalog as documents; return every exported CD with its element.

    ``out_dir`` then holds the documents as the page table, so that a load can read
    the folder as it is, and under ``cds`` every CD with its element or the reason
    why it was left out.
    """
    spark = catalog.cd.sparkSession
    judged = judge_cds(catalog)
    judged.write.parquet(f"{out_dir}/judged")
    items = xml_export.cd_items(catalog, spark.read.schema(judged.schema).parquet(f"{out_dir}/judged"))
    items.write.parquet(f"{out_dir}/cds")
    exported = spark.read.schema(items.schema).parquet(f"{out_dir}/cds").where("item is not null").select("asin", "item")
    xml_export.documents(exported).write.parquet(table_path(out_dir, "search_pages"))
    return exported


def catalog_xml_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the exported catalog as documents that a load reads; every CD in them with its element."""
    return export_documents(Catalog.from_export(spark, base_dir), new_work_dir(spark, "xml-export"))
