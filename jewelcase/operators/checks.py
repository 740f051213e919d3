"""The catalog's rules as row-flagging operators.

Parquet tables enforce no keys, checks or NOT NULL, so each rule here finds
the stored rows that break it. Rules:

* required: every column is present and not the empty string (a value of
  only spaces is not empty);
* domain: an ASIN fits CHAR(10) after dropping trailing spaces, a text fits
  VARCHAR(100), counting Unicode code points;
* price: both prices are >= 0 (a used price above the new one is allowed);
* disc_number, track_number: numbers are > 0 (gaps are allowed);
* disc_key, track_key: (cd, number) is unique per disc, and (cd, disc,
  title, number) per track, so one track number may carry two titles;
* disc_orphan, track_orphan: a disc's CD and a track's disc exist.

Key and orphan rules compare ASINs through ``asin_key``. Duplicate-key
counts are partial aggregates by key, so a key held by many rows is
counted on every partition before one small shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.schema import ASIN_LENGTH, TEXT_LENGTH

_ROW_ID = {
    "cd": lambda: [
        F.col("asin").alias("asin"),
        F.lit(None).cast("int").alias("disc_number"),
        F.lit(None).cast("int").alias("track_number"),
        F.lit(None).cast("string").alias("track_title"),
    ],
    "disc": lambda: [
        F.col("cd_asin").alias("asin"),
        F.col("number").alias("disc_number"),
        F.lit(None).cast("int").alias("track_number"),
        F.lit(None).cast("string").alias("track_title"),
    ],
    "track": lambda: [
        F.col("cd_asin").alias("asin"),
        F.col("disc_number").alias("disc_number"),
        F.col("number").alias("track_number"),
        F.col("title").alias("track_title"),
    ],
}

_TEXT_COLUMNS = {"cd": ["artist", "label", "title"], "disc": [], "track": ["title"]}
_KEY_COLUMN = {"cd": "asin", "disc": "cd_asin", "track": "cd_asin"}


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype == "string":
        return F.col(name).isNull() | (F.col(name) == F.lit(""))
    return F.col(name).isNull()


def required_violations(catalog: Catalog) -> DataFrame:
    """One row per (table, offending row, column) with a null or empty value."""
    parts = []
    for table in ("cd", "disc", "track"):
        df = catalog.table(table)
        missing = F.array_compact(F.array(*[F.when(_is_missing(df, c), F.lit(c)) for c in df.columns]))
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.explode(missing).alias("column_name"), *_ROW_ID[table]())
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def _domain_checks(table: str) -> list[tuple[str, Column]]:
    key = _KEY_COLUMN[table]
    checks = [(key, F.length(asin_key(key)), ASIN_LENGTH)]
    checks += [(c, F.length(c), TEXT_LENGTH) for c in _TEXT_COLUMNS[table]]
    return checks


def domain_violations(catalog: Catalog) -> DataFrame:
    """Over-long values: one row per (table, offending row, column), with the length."""
    parts = []
    for table in ("cd", "disc", "track"):
        df = catalog.table(table)
        too_long = [
            F.when(length > limit, F.struct(F.lit(name).alias("name"), length.cast("int").alias("length")))
            for name, length, limit in _domain_checks(table)
        ]
        parts.append(
            df.select(*_ROW_ID[table](), F.explode(F.array_compact(F.array(*too_long))).alias("_value")).select(
                F.lit(table).alias("table_name"),
                F.col("_value.name").alias("column_name"),
                "asin",
                "disc_number",
                "track_number",
                "track_title",
                F.col("_value.length").alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def negative_prices(cd: DataFrame) -> DataFrame:
    """CDs with a negative used or new price; null prices pass."""
    return cd.where((F.col("low_used_price") < 0) | (F.col("low_new_price") < 0)).select(
        "asin", "low_used_price", "low_new_price"
    )


def nonpositive_disc_numbers(disc: DataFrame) -> DataFrame:
    """Distinct discs numbered <= 0, with how many rows carry each."""
    return (
        disc.where(F.col("number") <= 0)
        .groupBy("cd_asin", "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def nonpositive_track_numbers(track: DataFrame) -> DataFrame:
    """Distinct tracks numbered <= 0, with how many rows equal each."""
    return (
        track.where(F.col("number") <= 0)
        .groupBy("cd_asin", "disc_number", "title", "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def duplicate_cd_keys(cd: DataFrame) -> DataFrame:
    """CD keys held by two or more rows (ASINs differing only in trailing spaces)."""
    return (
        cd.groupBy(asin_key("asin").alias("asin"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("asin")).alias("stored_as"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_disc_keys(disc: DataFrame) -> DataFrame:
    """Disc keys (CD, number) held by two or more rows."""
    return (
        disc.groupBy(asin_key("cd_asin").alias("cd_asin"), "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_track_keys(track: DataFrame) -> DataFrame:
    """Track keys (CD, disc, title, number) held by two or more rows.

    A null title cannot be part of a key, so those rows are left out.
    """
    return (
        track.where(F.col("title").isNotNull())
        .groupBy(asin_key("cd_asin").alias("cd_asin"), "disc_number", "title", "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def disc_orphans(catalog: Catalog) -> DataFrame:
    """Distinct discs whose CD is not in the catalog, with their row counts."""
    cd_keys = catalog.cd.select(asin_key("asin").alias("_key"))
    return (
        catalog.disc.groupBy("cd_asin", "number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("_key", asin_key("cd_asin"))
        .join(cd_keys, "_key", "left_anti")
        .drop("_key")
    )


def track_orphans(catalog: Catalog) -> DataFrame:
    """Distinct (CD, disc) of tracks with no such disc, with their row counts."""
    disc_keys = catalog.disc.select(asin_key("cd_asin").alias("_key"), F.col("number").alias("disc_number"))
    return (
        catalog.track.groupBy("cd_asin", "disc_number")
        .agg(F.count(F.lit(1)).alias("tracks"))
        .withColumn("_key", asin_key("cd_asin"))
        .join(disc_keys, ["_key", "disc_number"], "left_anti")
        .select("cd_asin", "disc_number", "tracks")
    )


# (rule, table) pairs the audit reports, in report order.
AUDIT_RULES = [
    ("required", "cd"),
    ("domain", "cd"),
    ("price", "cd"),
    ("required", "disc"),
    ("domain", "disc"),
    ("disc_number", "disc"),
    ("disc_key", "disc"),
    ("disc_orphan", "disc"),
    ("required", "track"),
    ("domain", "track"),
    ("track_number", "track"),
    ("track_key", "track"),
    ("track_orphan", "track"),
]


def flag_rows(catalog: Catalog) -> dict[str, DataFrame]:
    """Each table's rows with one boolean column per rule it is audited for.

    Key and orphan flags come from joins with per-key aggregates; for the key
    rules only repeated keys are joined, which are few.
    """
    cd, disc, track = catalog.cd, catalog.disc, catalog.track

    def any_missing(df):
        return reduce(lambda a, b: a | b, [_is_missing(df, c) for c in df.columns])

    def any_too_long(table):
        return reduce(lambda a, b: a | b, [F.coalesce(l > lim, F.lit(False)) for _, l, lim in _domain_checks(table)])

    cd_flags = cd.select(
        "*",
        any_missing(cd).alias("required"),
        any_too_long("cd").alias("domain"),
        F.coalesce((F.col("low_used_price") < 0) | (F.col("low_new_price") < 0), F.lit(False)).alias("price"),
    )

    cd_keys = cd.select(asin_key("asin").alias("_key")).distinct().withColumn("_cd_found", F.lit(True))
    repeated_discs = duplicate_disc_keys(disc).withColumnsRenamed({"cd_asin": "_key", "occurrences": "_key_rows"})
    disc_flags = (
        disc.withColumn("_key", asin_key("cd_asin"))
        .join(repeated_discs, ["_key", "number"], "left")
        .join(cd_keys, "_key", "left")
        .select(
            "cd_asin",
            "number",
            any_missing(disc).alias("required"),
            any_too_long("disc").alias("domain"),
            F.coalesce(F.col("number") <= 0, F.lit(False)).alias("disc_number"),
            F.col("_key_rows").isNotNull().alias("disc_key"),
            F.col("_cd_found").isNull().alias("disc_orphan"),
        )
    )

    disc_found = (
        disc.select(asin_key("cd_asin").alias("_key"), F.col("number").alias("disc_number"))
        .distinct()
        .withColumn("_disc_found", F.lit(True))
    )
    repeated_tracks = duplicate_track_keys(track).withColumnsRenamed({"cd_asin": "_key", "occurrences": "_key_rows"})
    track_flags = (
        track.withColumn("_key", asin_key("cd_asin"))
        .join(repeated_tracks, ["_key", "disc_number", "title", "number"], "left")
        .join(disc_found, ["_key", "disc_number"], "left")
        .select(
            "cd_asin",
            "disc_number",
            "title",
            "number",
            any_missing(track).alias("required"),
            any_too_long("track").alias("domain"),
            F.coalesce(F.col("number") <= 0, F.lit(False)).alias("track_number"),
            F.col("_key_rows").isNotNull().alias("track_key"),
            F.col("_disc_found").isNull().alias("track_orphan"),
        )
    )
    return {"cd": cd_flags, "disc": disc_flags, "track": track_flags}


def quarantine(flagged: DataFrame, table: str) -> DataFrame:
    """Offending rows of one table, one row per (rule, row) broken."""
    rules = [r for r, t in AUDIT_RULES if t == table]
    data = [c for c in flagged.columns if c not in rules]
    exploded = flagged.select(
        *data,
        F.explode(
            F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))
        ).alias("rule"),
    )
    return exploded


def violation_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each (rule, table), zero counts included."""
    spark = next(iter(quarantined.values())).sparkSession
    counts = reduce(
        DataFrame.unionByName,
        [
            q.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
            for t, q in quarantined.items()
        ],
    )
    rules = spark.createDataFrame(AUDIT_RULES, "rule string, table_name string")
    return rules.join(counts, ["rule", "table_name"], "left").select(
        "rule", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
