"""The stored catalog as search documents, the form that the loader reads.

A CD moves with all its discs and tracks, or not at all. Left out are CDs that a
load would not store the same way: those that break a rule of the catalog, have
no disc, have a disc without tracks, or hold a character that XML forbids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.functions.money import to_cents
from jewelcase.sources.xml_pages import ROOT_ELEMENT

#: What XML 1.0 allows in no form, not even escaped.
FORBIDDEN = r"[^\x{9}\x{A}\x{D}\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
#: Characters that a text can't hold as they are; the first must be replaced first.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
ITEMS_PER_DOCUMENT = 25


def _text(col: str) -> Column:
    text = F.col(col)
    for character, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return text


def _element(name: str, *content: Column, number: str | None = None) -> Column:
    start = [F.lit(f"<{name}>")] if number is None else [F.lit(f'<{name} Number="'), F.col(number), F.lit('">')]
    return F.concat(*start, *content, F.lit(f"</{name}>"))


def _joined(order: list[str], element: Column) -> Column:
    """The elements of a group, one after the other, sorted by some columns."""
    rows = F.sort_array(F.collect_list(F.struct(*order, element.alias("_element"))))
    return F.array_join(F.transform(rows, lambda row: row["_element"]), "")


def cd_items(catalog: Catalog, judged: DataFrame) -> DataFrame:
    """Every CD with its ``item`` element, or with the reason why it is ``left_out``.

    ``judged`` says which CDs keep all rules, see
    :func:`~jewelcase.operators.catalog_import.judge_cds`. Only their discs and
    tracks are gathered, so rows repeated under one key never come together.
    """
    keyed = judged.withColumn("_key", asin_key("asin"))
    accepted = keyed.where("accepted").select("_key")
    of_accepted = lambda rows: rows.withColumn("_key", asin_key("cd_asin")).join(accepted, "_key", "left_semi")
    tracks = (
        of_accepted(catalog.track)
        .groupBy("_key", F.col("disc_number").alias("number"))
        .agg(
            _joined(["number", "title"], _element("Track", _text("title"), number="number")).alias("_tracks"),
            F.bool_or(F.col("title").rlike(FORBIDDEN)).alias("_forbidden"),
        )
    )
    discs = (
        of_accepted(catalog.disc)
        .join(tracks, ["_key", "number"], "left")
        .groupBy("_key")
        .agg(
            _joined(["number"], _element("Disc", F.col("_tracks"), number="number")).alias("_discs"),
            F.bool_or(F.col("_tracks").isNull()).alias("_empty_disc"),
            F.bool_or("_forbidden").alias("_forbidden"),
        )
    )
    amount = lambda price: _element("Amount", to_cents(price).cast("string"))
    item = _element(
        "Item",
        _element("ASIN", F.rtrim(_text("asin"))),
        _element(
            "ItemAttributes",
            _element("Artist", _text("artist")),
            _element("Label", _text("label")),
            _element("NumberOfDiscs", F.col("discs").cast("string")),
            _element("Title", _text("title")),
        ),
        _element(
            "OfferSummary",
            _element("LowestNewPrice", amount("low_new_price")),
            _element("LowestUsedPrice", amount("low_used_price")),
        ),
        _element("Tracks", F.col("_discs")),
    )
    texts = F.concat("asin", "artist", "label", "title")
    left_out = (
        F.when(~F.col("accepted"), F.lit("breaks_rule"))
        .when(F.col("_discs").isNull(), F.lit("no_disc"))
        .when(F.col("_empty_disc"), F.lit("disc_without_tracks"))
        .when(F.col("_forbidden") | texts.rlike(FORBIDDEN), F.lit("forbidden_character"))
    )
    return keyed.join(discs, "_key", "left").select(
        "asin", F.when(left_out.isNull(), item).alias("item"), left_out.alias("left_out")
    )


def documents(items: DataFrame, per_document: int = ITEMS_PER_DOCUMENT) -> DataFrame:
    """Items as rows of the page table, about ``per_document`` in each document."""
    pages = items.count() // per_document + 1
    body = F.concat(
        F.lit(f"<{ROOT_ELEMENT}><Items>"), _joined(["asin"], F.col("item")), F.lit(f"</Items></{ROOT_ELEMENT}>")
    )
    return items.groupBy(F.pmod(F.xxhash64("asin"), F.lit(pages)).alias("page_id")).agg(body.alias("body")).select(
        "page_id",
        F.format_string("export/%012d.xml", "page_id").alias("file_path"),
        F.current_timestamp().alias("fetched_at"),
        "body",
    )
