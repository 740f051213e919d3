"""Price statistics and per-artist summaries of a stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.functions.money import PRICE_TYPE, price_stats_columns
from jewelcase.functions.text import artist_normal_form

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def price_stats(cd: DataFrame, artist: str | None = None, rounding: str = "truncate") -> DataFrame:
    """One row: exact truncated averages, minima and maxima of both prices.

    Every CD counts, with or without discs. With ``artist`` only that
    artist's CDs (exact match) count; no match gives one row of nulls.
    ``rounding='half_up'`` rounds the averages instead of truncating them.
    """
    rows = cd if artist is None else cd.where(F.col("artist") == F.lit(artist))
    return rows.agg(*price_stats_columns(rounding=rounding))


def price_stats_by_artist(cd: DataFrame, rounding: str = "truncate") -> DataFrame:
    """The price summary of every non-null artist in one aggregation.

    A heavily represented artist costs nothing extra: every partition
    combines its rows into sums, counts, minima and maxima before the
    shuffle, so the shuffle carries one row per artist per partition.
    """
    return cd.where(F.col("artist").isNotNull()).groupBy("artist").agg(*price_stats_columns(rounding=rounding))


def artist_catalog_summary(catalog: Catalog) -> DataFrame:
    """Per artist: CDs, distinct discs, distinct tracks and new-price range.

    Discs and tracks are counted per CD key first (a disc belongs to one CD),
    so the per-artist step only sums per-CD counts and never builds a set of
    an artist's discs or tracks.
    """
    discs = catalog.disc.select(asin_key("cd_asin").alias("_key"), F.col("number").alias("disc_number")).distinct()
    tracks = catalog.track.select(
        asin_key("cd_asin").alias("_key"), "disc_number", "title", "number"
    ).distinct()
    tracks_per_disc = tracks.groupBy("_key", "disc_number").agg(F.count(F.lit(1)).alias("_tracks"))
    per_cd = (
        discs.join(tracks_per_disc, ["_key", "disc_number"], "left")
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("_discs"),
            F.sum(F.coalesce("_tracks", F.lit(0))).alias("_tracks"),
        )
    )
    cds = catalog.cd.where(F.col("artist").isNotNull()).withColumn("_key", asin_key("asin"))
    return (
        cds.join(per_cd, "_key", "left")
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("cds"),
            F.sum(F.coalesce("_discs", F.lit(0))).cast("bigint").alias("discs"),
            F.sum(F.coalesce("_tracks", F.lit(0))).cast("bigint").alias("tracks"),
            F.min("low_new_price").cast(PRICE_TYPE).alias("min_new"),
            F.max("low_new_price").cast(PRICE_TYPE).alias("max_new"),
        )
    )


def artist_name_variants(cd: DataFrame) -> DataFrame:
    """Artists stored under several spellings differing in case or padding.

    The normal form (trimmed, NFC, lower case) is computed once per distinct
    stored spelling, not per CD row, so the Python step sees only the
    distinct names after a partial aggregation.
    """
    spellings = cd.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("_cds"))
    return (
        spellings.withColumn("normal_form", artist_normal_form("artist"))
        .groupBy("normal_form")
        .agg(
            F.sort_array(F.collect_list("artist")).alias("variants"),
            F.sum("_cds").cast("bigint").alias("cds"),
        )
        .where(F.size("variants") >= 2)
    )


def approx_price_quantiles(cd: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and deciles of the stored new and used prices.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so one pass over any catalog size gives values whose rank is within
    ``n / accuracy`` of the exact one, and each value is a stored price.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = cd.agg(
        F.percentile_approx("low_new_price", qs, accuracy).alias("new"),
        F.percentile_approx("low_used_price", qs, accuracy).alias("used"),
    )
    per_price = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("new").alias("price"), F.col("new").alias("_values")),
                F.struct(F.lit("used").alias("price"), F.col("used").alias("_values")),
            )
        )
    )
    return per_price.select("price", F.posexplode(qs).alias("_i", "q"), "_values").select(
        "price",
        F.col("q").cast("double"),
        F.try_element_at("_values", F.col("_i") + 1).cast(PRICE_TYPE).alias("value"),
    )
