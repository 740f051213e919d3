"""Reports over a stored catalog: the listing, CD lookups and CD contents.

ASINs compare through :func:`jewelcase.functions.keys.asin_key`. Every report
aggregates the disc and track tables on the CD key *before* joining them to
the CD table, so the join input is one row per key and a CD with many disc
or track rows costs a partial aggregate, not a skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key, asin_lookup

LISTING_COLUMNS = ["asin", "artist", "cdtitle", "label", "newprice", "usedprice", "disccnt"]


def disc_counts(disc: DataFrame) -> DataFrame:
    """Number of stored disc rows per CD key; repeated rows count each time."""
    return disc.groupBy(asin_key("cd_asin").alias("_key")).agg(F.count(F.lit(1)).alias("disccnt"))


def cd_with_disc_count(catalog: Catalog) -> DataFrame:
    """Every CD with at least one disc row, its six columns and ``disccnt``.

    The inner join hides CDs without discs; see :func:`cds_without_discs`.
    """
    cd = catalog.cd.withColumn("_key", asin_key("asin"))
    return cd.join(disc_counts(catalog.disc), "_key", "inner").drop("_key")


def listing_rows(catalog: Catalog) -> DataFrame:
    """The listing's columns, unordered."""
    return cd_with_disc_count(catalog).select(
        "asin",
        "artist",
        F.col("title").alias("cdtitle"),
        "label",
        F.col("low_new_price").alias("newprice"),
        F.col("low_used_price").alias("usedprice"),
        F.col("disccnt").cast("bigint"),
    )


def listing_order() -> list:
    """Artist, then title, then ASIN; code-point order, nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("artist", "cdtitle", "asin")]


def list_cds(catalog: Catalog) -> DataFrame:
    """The main listing: CDs with discs, by artist, then title, then ASIN.

    Strings order by code point (Spark compares UTF-8 bytes), nulls last.
    The sort is a range-partitioned global sort, so it scales with the data.
    """
    return listing_rows(catalog).orderBy(*listing_order())


def cd_lookup(catalog: Catalog, asin: str) -> DataFrame:
    """The listing row of one CD; empty if unknown or without discs.

    The ASIN predicate is applied to both scans before the join so Parquet
    row groups of other CDs are skipped.
    """
    narrowed = Catalog(
        catalog.cd.where(asin_lookup("asin", asin)),
        catalog.disc.where(asin_lookup("cd_asin", asin)),
        catalog.track,
    )
    return listing_rows(narrowed)


def cds_by_artist(cd: DataFrame, artist: str) -> DataFrame:
    """CDs whose artist equals ``artist`` exactly (case, spaces, Unicode form)."""
    return cd.where(F.col("artist") == F.lit(artist))


def cds_without_discs(catalog: Catalog) -> DataFrame:
    """CDs no disc row refers to: hidden by the listing, counted by statistics."""
    keys = catalog.disc.select(asin_key("cd_asin").alias("_key"))
    return (
        catalog.cd.withColumn("_key", asin_key("asin"))
        .join(keys, "_key", "left_anti")
        .drop("_key")
    )


def cd_disc_join(catalog: Catalog) -> DataFrame:
    """Every CD paired with each of its disc rows (repeats kept)."""
    cd = catalog.cd.withColumn("_key", asin_key("asin"))
    disc = catalog.disc.select(asin_key("cd_asin").alias("_key"), F.col("number").alias("disc_number"))
    return cd.join(disc, "_key", "inner").drop("_key")


def cd_discs(catalog: Catalog) -> DataFrame:
    """Each CD with discs and its distinct disc numbers, ascending."""
    numbers = (
        catalog.disc.select(asin_key("cd_asin").alias("_key"), "number")
        .distinct()
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("number")).alias("disc_numbers"))
    )
    return (
        catalog.cd.select("asin", asin_key("asin").alias("_key"))
        .join(numbers, "_key", "inner")
        .select("asin", "disc_numbers")
    )


def _distinct_discs_of_known_cds(catalog: Catalog) -> DataFrame:
    cd_keys = catalog.cd.select(asin_key("asin").alias("_key"))
    return (
        catalog.disc.select("cd_asin", "number")
        .distinct()
        .withColumn("_key", asin_key("cd_asin"))
        .join(cd_keys, "_key", "left_semi")
    )


def _distinct_tracks(track: DataFrame) -> DataFrame:
    return track.select(
        asin_key("cd_asin").alias("_key"), "disc_number", "number", "title"
    ).distinct()


def disc_tracks(catalog: Catalog) -> DataFrame:
    """Each stored disc of a known CD with its tracks as (number, title).

    Tracks are distinct, ordered by number then title (null title first);
    a disc without tracks gets an empty list.
    """
    per_disc = (
        _distinct_tracks(catalog.track)
        .groupBy("_key", F.col("disc_number").alias("number"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("number").alias("number"), F.col("title").alias("title")))
            ).alias("tracks")
        )
    )
    discs = _distinct_discs_of_known_cds(catalog)
    return discs.join(per_disc, ["_key", "number"], "left").select(
        "cd_asin",
        F.col("number").alias("disc_number"),
        F.coalesce(
            "tracks",
            F.array().cast("array<struct<number:int,title:string>>"),
        ).alias("tracks"),
    )


def cd_detail(catalog: Catalog, asins: DataFrame | None = None) -> DataFrame:
    """Full contents of every listed CD: one row per (disc, track).

    A disc with no track appears once with null track columns. Discs and
    tracks are deduplicated on their keys; orphans give no row. ``asins``
    (one column ``asin``) narrows the report to those CDs.
    """
    cd = catalog.cd.select("asin", asin_key("asin").alias("_key"))
    if asins is not None:
        cd = cd.join(asins.select(asin_key("asin").alias("_key")).distinct(), "_key", "left_semi")
    discs = (
        catalog.disc.select(asin_key("cd_asin").alias("_key"), F.col("number").alias("disc_number"))
        .distinct()
        .join(cd, "_key", "inner")
    )
    tracks = _distinct_tracks(catalog.track).select(
        "_key",
        "disc_number",
        F.col("number").alias("track_number"),
        F.col("title").alias("track_title"),
    )
    return discs.join(tracks, ["_key", "disc_number"], "left").select(
        "asin", "disc_number", "track_number", "track_title"
    )


def _track_line(number: Column, title: Column) -> Column:
    return F.concat_ws(
        "\t",
        F.coalesce(number.cast("string"), F.lit("null")),
        F.coalesce(F.concat(F.lit("'"), title, F.lit("'")), F.lit("null")),
    )


def single_cd_lines(catalog: Catalog, asin: str) -> DataFrame:
    """The detail report of one CD as numbered lines (``line_no``, ``line``).

    All three tables are filtered by the ASIN where they are read. A CD that
    is not listed gives the header alone.
    """
    from jewelcase.sources.text_export import format_line, header_line

    spark = catalog.cd.sparkSession
    disc = catalog.disc.where(asin_lookup("cd_asin", asin))
    track = catalog.track.where(asin_lookup("cd_asin", asin))
    row = listing_rows(Catalog(catalog.cd.where(asin_lookup("asin", asin)), disc, track))
    listed = row.select(asin_key("asin").alias("key"))
    number, title = F.lit(None).cast("int"), F.lit(None).cast("string")
    part = lambda rows, kind, line, disc_number=number, n=number, t=title: rows.select(
        disc_number.alias("disc"), F.lit(kind).alias("kind"), n.alias("number"), t.alias("title"), line.alias("line")
    )
    discs = disc.select(asin_key("cd_asin").alias("key"), "number").distinct().join(listed, "key", "left_semi")
    tracks = track.select("disc_number", "number", "title").distinct()
    tracks = tracks.join(discs.select(F.col("number").alias("disc_number")), "disc_number", "left_semi")
    d = F.col("number")
    lines = (
        part(spark.range(1), 0, F.lit(header_line(LISTING_COLUMNS)))
        .union(part(row, 1, format_line(row, LISTING_COLUMNS, pad_asin=True)))
        .union(part(discs, 2, F.concat(F.lit("DiscNum: "), d.cast("string")), d))
        .union(part(discs, 3, F.lit(header_line(["TRACKNUM", "TRACKTITLE"])), d))
        .union(part(tracks, 4, _track_line(d, F.col("title")), F.col("disc_number"), d, F.col("title")))
    )
    # One CD's lines are few, so they can be numbered in one place.
    order = Window.orderBy(F.asc_nulls_first("disc"), "kind", F.asc_nulls_first("number"), F.asc_nulls_first("title"))
    return lines.select(F.row_number().over(order).cast("bigint").alias("line_no"), "line")


def cd_detail_text(catalog: Catalog, asins: DataFrame | None = None) -> DataFrame:
    """The detail report as text, one block per CD.

    The block is the listing header and row, then for each disc in number
    order ``DiscNum: n``, the track header and one line per track. Returns
    ``asin, text``. ``asins`` (one column ``asin``) narrows the CDs.
    """
    from jewelcase.sources.text_export import format_line, header_line

    rows = listing_rows(catalog)
    if asins is not None:
        rows = rows.join(asins.select(asin_key("asin").alias("_k")), asin_key("asin") == F.col("_k"), "left_semi")
    row_line = format_line(rows, LISTING_COLUMNS, pad_asin=True)
    # Discs are distinct by CD key, as in cd_detail.
    tracks = disc_tracks(catalog).withColumn("_k", asin_key("cd_asin")).dropDuplicates(["_k", "disc_number"])
    disc_block = tracks.select(
        asin_key("cd_asin").alias("_key"),
        "disc_number",
        F.concat_ws(
            "\n",
            F.concat(F.lit("DiscNum: "), F.col("disc_number").cast("string")),
            F.lit(header_line(["TRACKNUM", "TRACKTITLE"])),
            F.when(
                F.size("tracks") > 0,
                F.array_join(F.transform("tracks", lambda t: _track_line(t["number"], t["title"])), "\n"),
            ),
        ).alias("block"),
    )
    per_cd = disc_block.groupBy("_key").agg(
        F.sort_array(F.collect_list(F.struct("disc_number", "block"))).alias("discs")
    )
    return (
        rows.withColumn("_key", asin_key("asin"))
        .withColumn("_line", row_line)
        .join(per_cd, "_key", "left")
        .select(
            "asin",
            F.concat_ws(
                "\n",
                F.lit(header_line(LISTING_COLUMNS)),
                F.col("_line"),
                F.array_join(F.transform(F.coalesce("discs", F.array()), lambda d: d["block"]), "\n"),
            ).alias("text"),
        )
    )


def cd_contents(catalog: Catalog) -> DataFrame:
    """Every CD, also without discs, with the number of its disc rows and all its track rows in order."""
    discs = catalog.disc.groupBy(asin_key("cd_asin").alias("_key")).agg(F.count("*").alias("discs"))
    tracks = catalog.track.groupBy(asin_key("cd_asin").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("disc_number", "number", "title"))).alias("tracks")
    )
    none = F.array().cast(tracks.schema["tracks"].dataType)
    return (
        catalog.cd.withColumn("_key", asin_key("asin"))
        .join(discs, "_key", "left")
        .join(tracks, "_key", "left")
        .select(*catalog.cd.columns, F.coalesce("discs", F.lit(0)).alias("discs"), F.coalesce("tracks", none).alias("tracks"))
    )
