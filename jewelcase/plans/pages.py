"""Jobs over the delivered XML pages: scans, checks and catalog loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.catalog import CatalogStore
from jewelcase.operators import load, reports
from jewelcase.operators.item_listing import item_listing
from jewelcase.operators.prices import utc_day
from jewelcase.operators.staleness import stale_cds
from jewelcase.session import new_work_dir, write_partitioned
from jewelcase.sources import xml_pages
from jewelcase.sources.tables import read_legacy_cd, read_legacy_track, read_search_pages

DEFAULT_RESTART_CUT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def parsed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered page parsed; copies are dropped from the results."""
    return xml_pages.parse_pages(read_search_pages(spark, base_dir))


def fields_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return xml_pages.item_fields(xml_pages.scan_items(parsed_pages(spark, base_dir)))


def xml_item_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of readable pages, in document order, with its source."""
    items = xml_pages.scan_items(parsed_pages(spark, base_dir))
    return items.select(
        "page_id", "file_path", "position", xml_pages.first_text(F.col("item.ASIN")).alias("asin")
    )


def xml_file_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's status; quarantined page ids are written to a side table."""
    work = new_work_dir(spark, "quarantine-pages")
    status = xml_pages.page_status(parsed_pages(spark, base_dir))
    status.write.mode("errorifexists").parquet(f"{work}/status")
    stored = spark.read.schema(status.schema).parquet(f"{work}/status")
    stored.where(F.col("status") == "quarantined").select("page_id", "file_path", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{work}/quarantined")
    return stored


def usable_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each item is usable, with its kept and dropped disc counts."""
    return fields_of(spark, base_dir).select("page_id", "position", "usable", "kept_discs", "dropped_discs")


def item_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's scalar fields as the loader reads them."""
    return fields_of(spark, base_dir).select(
        "page_id", "position", "artist", "title", "label", "new_cents", "used_cents", "declared_discs"
    )


def unnest_discs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept disc of each usable item, before validation."""
    return xml_pages.unnest_discs(fields_of(spark, base_dir))


def unnest_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept track of each usable item, before validation."""
    return xml_pages.unnest_tracks(fields_of(spark, base_dir))


def declared_vs_kept_discs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable items whose declared disc count differs from the discs kept."""
    fields = fields_of(spark, base_dir)
    return fields.where(F.col("usable") & ~F.col("declared_discs").eqNullSafe(F.col("kept_discs"))).select(
        "page_id", "position", "asin", "declared_discs", "kept_discs"
    )


def repeated_item_asins(spark: SparkSession, base_dir: str) -> DataFrame:
    """ASINs offered by more than one item, where the load must pick one."""
    items = xml_item_scan(spark, base_dir).where(F.col("asin").isNotNull())
    return (
        items.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("page_id").alias("pages"),
            F.min("file_path").alias("first_file"),
        )
        .where(F.col("items") > 1)
    )


def item_listing_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run: every usable item as a text block, or up to its first bad field."""
    return item_listing(fields_of(spark, base_dir))


def load_pages(
    store: CatalogStore,
    pages: DataFrame,
    work_dir: str,
    batch: tuple[str, int] | None = None,
    swap_title_label: bool = False,
) -> DataFrame:
    """Load ``pages`` on top of the store's current catalog; return the audit.

    Pages are parsed once into a written table of item fields, which the
    judging reads twice (for the first valid item per ASIN and for every
    item). The audit and the new cd, disc and track rows then come from one
    write partitioned by kind; each table's folder is appended to the
    current version, published only after everything is written.
    """
    spark = store.spark
    catalog = store.read()
    parsed = xml_pages.parse_pages(pages)
    fields = xml_pages.item_fields(xml_pages.scan_items(parsed))
    fields.write.mode("errorifexists").parquet(f"{work_dir}/fields")
    fields = spark.read.schema(fields.schema).parquet(f"{work_dir}/fields")
    outputs = load.load_outputs(load.decide_items(catalog.cd, fields), swap_title_label)
    # Sorted by key inside each file, so ASIN lookups skip row groups.
    outputs = outputs.sortWithinPartitions("kind", "asin", "cd_asin")
    write_partitioned(outputs, f"{work_dir}/out", "kind", ["audit", "cd", "disc", "track"])
    store.publish(append={t: f"{work_dir}/out/kind={t}" for t in ("cd", "disc", "track")}, batch=batch)
    return read_audit(spark, f"{work_dir}/out")


AUDIT_SCHEMA = (
    "page_id bigint, file_path string, position int, asin string, status string,"
    " reasons array<string>, kept_discs int, dropped_discs int, kind string"
)


def loads_under(store: CatalogStore, folder: str) -> list[str]:
    """The working folders under ``folder`` of the loads that were published."""
    return [path.removesuffix("/out/kind=cd") for path in store.appended_folders(f"{folder}/")]


def read_audits(spark: SparkSession, work_dirs: list[str]) -> DataFrame:
    """The audit rows of several loads, given by their working folders."""
    schema = AUDIT_SCHEMA.removesuffix(", kind string")
    if not work_dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{d}/out/kind=audit" for d in work_dirs])


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit rows of a load's output folder."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(out_dir).where(F.col("kind") == "audit").drop("kind")


def _load_all(spark: SparkSession, base_dir: str) -> tuple[CatalogStore, DataFrame]:
    work = new_work_dir(spark, "load")
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    audit = load_pages(store, read_search_pages(spark, base_dir), f"{work}/run")
    return store, audit


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every page on top of the exported catalog; return the new cd table."""
    store, _ = _load_all(spark, base_dir)
    return store.read(refresh=False).cd


def item_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, rejected or skipped, with reasons, for every item."""
    _, audit = _load_all(spark, base_dir)
    return audit


def reason_counts(audit: DataFrame) -> DataFrame:
    """Items per load status and reason; an accepted or skipped item has reason null."""
    exploded = audit.select(
        "status", F.explode_outer(F.when(F.size("reasons") > 0, F.col("reasons"))).alias("reason")
    )
    return exploded.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("items"))


def load_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many items a load accepts, skips, and rejects for each reason."""
    _, audit = _load_all(spark, base_dir)
    return reason_counts(audit)


def daily_outcomes(stored_cd: DataFrame, fields: DataFrame) -> DataFrame:
    """Items per UTC day of fetch time and outcome: a load status or a broken rule."""
    outcomes = load.item_outcomes(load.decide_items(stored_cd, fields))
    return (
        outcomes.select(utc_day(F.col("fetched_at")).alias("day"), F.explode("outcomes").alias("outcome"))
        .groupBy("day", "outcome")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def _written_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item fields as a written table, for jobs that read them more than once."""
    fields = fields_of(spark, base_dir)
    path = f"{new_work_dir(spark, 'items')}/fields"
    fields.write.parquet(path)
    return spark.read.schema(fields.schema).parquet(path)


def load_reason_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many items a load accepts, skips and rejects per day and rule, to see when pages got worse."""
    return daily_outcomes(read_legacy_cd(spark, base_dir), _written_fields(spark, base_dir))


def stale_stored_cds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored CDs that the newest delivered item describes differently."""
    return stale_cds(
        read_legacy_cd(spark, base_dir), read_legacy_track(spark, base_dir), _written_fields(spark, base_dir)
    )


def loaded_catalog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all pages, then produce the catalog listing over the result."""
    store, _ = _load_all(spark, base_dir)
    return reports.list_cds(store.read(refresh=False))


def resume_load(store: CatalogStore, pages: DataFrame, done_audits: list[str], work_dir: str) -> DataFrame:
    """Load the pages no earlier run has loaded, on top of the stored catalog.

    ``done_audits`` are the audit folders of earlier runs; a page whose
    items appear there (or that an earlier run read without items) is not
    loaded again.
    """
    spark = store.spark
    done = spark.read.schema("page_id bigint").parquet(*done_audits).select("page_id").distinct() if done_audits else None
    rest = pages if done is None else pages.join(done, "page_id", "left_anti")
    return load_pages(store, rest, work_dir)


def load_catalog_restart(spark: SparkSession, base_dir: str, cut: dt.datetime = DEFAULT_RESTART_CUT) -> DataFrame:
    """A load stopped after the pages fetched before ``cut``, then resumed.

    Load order is fetch time first, so the stored result of the first run is
    exactly the state an uninterrupted load reaches at the cut, and the
    resumed run ends with the same tables and audit. Returns the cd table.
    """
    work = new_work_dir(spark, "load-restart")
    pages = read_search_pages(spark, base_dir)
    cut_ts = F.timestamp_micros(F.lit(int(cut.timestamp() * 1_000_000)))
    store = CatalogStore.from_export(spark, base_dir, f"{work}/catalog")
    load_pages(store, pages.where(F.col("fetched_at") < cut_ts), f"{work}/run1")
    resumed = CatalogStore(spark, f"{work}/catalog")
    resume_load(resumed, pages, [f"{work}/run1/out/kind=audit"], f"{work}/run2")
    return resumed.read(refresh=False).cd
