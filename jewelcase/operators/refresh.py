"""Bringing a catalog up to date with delivered items.

A load never changes a CD that is stored already. A refresh does: of each ASIN's
items that keep every rule, the newest takes the place of everything stored
under that ASIN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import TABLES, Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.operators import load
from jewelcase.operators.deletes import without_keys


def replace_cds(stored: Catalog, keys: DataFrame, items: DataFrame) -> Catalog:
    """The catalog without any row stored under the keys (column ``_key``), but with the rows of the items."""
    rows = load.load_outputs(items.withColumn("status", F.lit("accepted")))

    def table(name: str) -> DataFrame:
        kept = without_keys(stored.table(name), "asin" if name == "cd" else "cd_asin", keys)
        return kept.unionByName(rows.where(F.col("kind") == name).select(*kept.columns))

    return Catalog(**{name: table(name) for name in TABLES})


def judge_items(stored_cd: DataFrame, items: DataFrame) -> DataFrame:
    """Each item with its ``outcome``.

    ``items`` are judged by their own rules (:func:`load.item_reasons`). Outcomes
    are 'skipped' (no track on the first disc), 'rejected', 'outdated' (a newer
    valid item has the ASIN), 'replaced' (takes the place of a stored CD) and
    'added'. Newer is what was fetched later, then the higher page id and position.
    """
    valid = F.col("usable") & (F.size("reasons") == 0)
    newest = (
        items.where(valid)
        .groupBy(asin_key("asin").alias("_key"))
        .agg(F.max(F.struct("fetched_at", "page_id", "position")).alias("_last"))
        .join(stored_cd.select(asin_key("asin").alias("_key"), F.lit("replaced").alias("_found")).distinct(), "_key", "left")
        .select("_last.page_id", "_last.position", F.coalesce("_found", F.lit("added")).alias("_taken"))
    )
    # Joined by the item itself, so an ASIN offered very often does not pile up in one task.
    outcome = (
        F.when(~F.col("usable"), F.lit("skipped"))
        .when(~valid, F.lit("rejected"))
        .otherwise(F.coalesce("_taken", F.lit("outdated")))
    )
    return items.join(newest, ["page_id", "position"], "left").withColumn("outcome", outcome).drop("_taken")


def refresh(stored: Catalog, judged: DataFrame) -> Catalog:
    """The catalog with every added and replaced CD of judged items."""
    items = judged.where(F.col("outcome").isin("added", "replaced"))
    return replace_cds(stored, items.select(asin_key("asin").alias("_key")), items)
