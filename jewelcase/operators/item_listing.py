"""Dry run of a load: each usable item rendered as a text block.

The block lists the item's fields, then each kept disc and its tracks. At
the first field that is missing or not valid the block ends with an error
line instead, as a load would stop there. Rendering is column expressions
over the nested item, so it runs per item in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.text import parse_integer
from jewelcase.sources.xml_pages import track_title

SEPARATOR = "-" * 36


def _number(text: Column) -> Column:
    return parse_integer(text, "int", allow_padding=False)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _track_ok(t: Column) -> Column:
    return _number(t["_Number"]).isNotNull() & _present(track_title(t))


def _disc_ok(d: Column) -> Column:
    return _number(d["_Number"]).isNotNull() & F.forall(F.coalesce(d["Track"], F.array()), _track_ok)


def _track_lines(tracks: Column) -> Column:
    lines = F.transform(
        tracks,
        lambda t, j: F.when(
            F.forall(F.slice(tracks, 1, j), _track_ok),
            F.when(
                _track_ok(t),
                F.concat(F.lit("\t\tTrack "), _number(t["_Number"]).cast("string"), F.lit(": "), track_title(t)),
            ).otherwise(F.lit("\t\tERROR: track number or title is missing or not valid")),
        ),
    )
    return F.array_join(F.array_compact(lines), "\n")


def _disc_lines(discs: Column) -> Column:
    blocks = F.transform(
        discs,
        lambda d, i: F.when(
            F.forall(F.slice(discs, 1, i), _disc_ok),
            F.when(
                _number(d["_Number"]).isNotNull(),
                F.concat_ws(
                    "\n",
                    F.concat(F.lit("\tDiscNumber: "), _number(d["_Number"]).cast("string")),
                    _track_lines(F.coalesce(d["Track"], F.array())),
                ),
            ).otherwise(F.lit("\tERROR: DiscNumber is missing or not valid")),
        ),
    )
    return F.array_join(F.array_compact(blocks), "\n")


def _price(cents: str) -> Column:
    """Cents as a price, however large: the listing shows what was delivered."""
    return (F.col(cents).cast("decimal(20,0)") / 100).cast("decimal(21,2)").cast("string")


def item_listing(fields: DataFrame) -> DataFrame:
    """``page_id, position, text`` for every usable item."""
    checks = [
        ("ASIN", F.col("asin"), _present(F.col("asin"))),
        ("Artist", F.col("artist"), _present(F.col("artist"))),
        ("Title", F.col("title"), _present(F.col("title"))),
        ("Label", F.col("label"), _present(F.col("label"))),
        ("LowNewPrice", _price("new_cents"), F.col("new_cents").isNotNull()),
        ("LowUsedPrice", _price("used_cents"), F.col("used_cents").isNotNull()),
        ("NumDiscs", F.col("declared_discs").cast("string"), F.col("declared_discs").isNotNull()),
    ]
    lines = [F.lit(SEPARATOR)]
    so_far = F.lit(True)
    for name, value, ok in checks:
        lines.append(F.when(so_far & ok, F.concat(F.lit(f"{name}: "), value)))
        lines.append(F.when(so_far & ~ok, F.lit(f"ERROR: {name} is missing or not valid")))
        so_far = so_far & ok
    lines.append(F.when(so_far, _disc_lines(F.col("discs"))))
    return fields.where("usable").select(
        "page_id", "position", F.concat_ws("\n", *lines).alias("text")
    )
