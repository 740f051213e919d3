"""Product-search XML pages as catalog items.

A page is one delivered document. It is parsed whole with ``from_xml``:
a page is the unit of parallelism (one row, one task slice), and parsing
the whole document is what lets the job check it is well formed, number
its items in document order and ignore ``Item`` elements outside
``Items``. Pages are independent, so the work scales with the number of
pages; a single page must fit in a task's memory.

Reading rules:

* every leaf is declared as an array, so the *first* element in document
  order can be taken (a scalar field would keep the last repeat);
* CDATA sections become escaped text and comments are taken out first, so
  that nothing in them is mistaken for markup;
* ``Author`` is renamed to ``Artist`` before parsing, so the first of the
  two in document order is the artist;
* text is kept untrimmed and entities are decoded by the parser;
* a track's title is its whole text, that of child elements included: its
  content is wrapped in an element of its own and read as one string, with
  escaped ``<`` held apart from markup by a private-use character;
* ``from_xml`` ignores the root element's name and stops at the root's end
  tag, so the root name and trailing content are checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jewelcase.functions.text import parse_integer

ROOT_ELEMENT = "ItemSearchResponse"

_TEXTS = T.ArrayType(T.StringType())
_TRACK = T.StructType([T.StructField("_Number", T.StringType()), T.StructField("TrackText", T.StringType())])
_DISC = T.StructType([T.StructField("_Number", T.StringType()), T.StructField("Track", T.ArrayType(_TRACK))])
_AMOUNT = T.ArrayType(T.StructType([T.StructField("Amount", _TEXTS)]))
ITEM = T.StructType(
    [
        T.StructField("ASIN", _TEXTS),
        T.StructField(
            "ItemAttributes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("Artist", _TEXTS),
                        T.StructField("Title", _TEXTS),
                        T.StructField("Label", _TEXTS),
                        T.StructField("NumberOfDiscs", _TEXTS),
                    ]
                )
            ),
        ),
        T.StructField(
            "OfferSummary",
            T.ArrayType(
                T.StructType(
                    [T.StructField("LowestNewPrice", _AMOUNT), T.StructField("LowestUsedPrice", _AMOUNT)]
                )
            ),
        ),
        T.StructField("Tracks", T.ArrayType(T.StructType([T.StructField("Disc", T.ArrayType(_DISC))]))),
    ]
)
DOCUMENT = T.StructType(
    [
        T.StructField("Items", T.ArrayType(T.StructType([T.StructField("Item", T.ArrayType(ITEM))]))),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Markup that may stand before the root element or after its end tag.
# Repeats are possessive, so long runs of blanks need no stack.
_MISC = r"(?:\s++|<\?(?s:.*?)\?>|<!--(?s:.*?)-->)*+"
_DOCTYPE = r"(?:<!DOCTYPE[^>\[]*+(?:\[(?s:.*?)\]\s*+)?>" + _MISC + r")?"
_NAME = r"[A-Za-z_][A-Za-z0-9_.:-]*"
_ROOT_NAME = r"^\x{FEFF}?" + _MISC + _DOCTYPE + r"<(" + _NAME + r")"
_LAST_END_TAG = r"</(" + _NAME + r")\s*+>" + _MISC + r"$"
_SELF_CLOSED_ROOT = r"^\x{FEFF}?" + _MISC + _DOCTYPE + r"<" + _NAME + r"[^>]*/>" + _MISC + r"$"
_SECOND_ROOT = rf"</{ROOT_ELEMENT}\s*+>{_MISC}<{ROOT_ELEMENT}[\s/>]"
_ESCAPED_LESS = "\ue001"
#: What may hold characters that look like markup; whichever begins first counts.
_SECTION = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"


#: So many page ids, 16 MB of them, are broadcast at most.
BROADCAST_IDS = 1_000_000


def _or_empty(col: Column) -> Column:
    return F.coalesce(col, F.array())


def without_copies(pages: DataFrame) -> DataFrame:
    """Each page once. Repeated ids are found first, so that only the bodies of those pages move."""
    repeated = pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("page_id")
    found = repeated.limit(BROADCAST_IDS + 1).count()
    if not found:
        return pages
    if found <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    copies = pages.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])
    return pages.join(repeated, "page_id", "left_anti").unionByName(copies)


def plain_markup(body: Column) -> Column:
    """The same document without comments, and with escaped text for CDATA sections."""

    def plain(section: Column) -> Column:
        text = F.substr(section, F.lit(10), F.length(section) - 12)
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(character), F.lit(entity))
        return F.when(section.startswith("<![CDATA["), text).when(section.startswith("<?"), section).otherwise(F.lit(""))

    between = F.split(body, _SECTION, -1)
    sections = F.transform(F.regexp_extract_all(body, F.lit(_SECTION), F.lit(0)), plain)
    whole = F.array_join(F.zip_with(between, sections, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(body.contains("<![CDATA[") | body.contains("<!--"), whole).otherwise(body)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, copies once; add ``doc``, ``root`` and ``well_formed``."""
    pages = without_copies(pages)
    renamed = F.regexp_replace(plain_markup(F.col("body")), r"<(/?)Author(?=[\s/>])", "<$1Artist")
    renamed = F.regexp_replace(renamed, r"&(?:lt|#0*60|#x0*3[cC]);", _ESCAPED_LESS)
    renamed = F.regexp_replace(renamed, r"(<Track(?:\s[^>]*)?(?<!/)>)", "$1<TrackText>")
    renamed = F.regexp_replace(renamed, r"</Track\s*>", "</TrackText></Track>")
    root = F.regexp_extract("body", _ROOT_NAME, 1)
    last_end = F.regexp_extract("body", _LAST_END_TAG, 1)
    parsed = pages.select(
        "page_id",
        "file_path",
        "fetched_at",
        F.from_xml(renamed, DOCUMENT, XML_OPTIONS).alias("doc"),
        F.nullif(root, F.lit("")).alias("root"),
        last_end.alias("_last_end"),
        F.col("body").rlike(_SELF_CLOSED_ROOT).alias("_self_closed"),
        F.col("body").rlike(_SECOND_ROOT).alias("_second_root"),
    )
    well_formed = (
        F.col("doc").isNotNull()
        & F.col("doc._corrupt_record").isNull()
        & F.col("root").isNotNull()
        & ((F.col("_last_end") == F.col("root")) | F.col("_self_closed"))
        & ~F.col("_second_root")
    )
    return parsed.withColumn("well_formed", well_formed).drop("_last_end", "_self_closed", "_second_root")


def document_items(doc: Column) -> Column:
    """The ``Item`` children of every ``Items`` child of the root, in order."""
    return F.flatten(
        F.transform(_or_empty(F.array_compact(doc["Items"])), lambda i: _or_empty(i["Item"]))
    )


def _as_written(text: Column) -> Column:
    return F.translate(text, _ESCAPED_LESS, "<")


def first_text(values: Column) -> Column:
    return _as_written(F.try_element_at(values, F.lit(1)))


def track_title(track: Column) -> Column:
    """The whole text of a track, without the tags inside it."""
    return _as_written(F.regexp_replace(track["TrackText"], "<[^>]*>", ""))


def attribute_texts(item: Column, name: str) -> Column:
    return F.flatten(F.transform(_or_empty(item["ItemAttributes"]), lambda a: _or_empty(a[name])))


def amount_texts(item: Column, offer: str) -> Column:
    prices = F.flatten(F.transform(_or_empty(item["OfferSummary"]), lambda o: _or_empty(o[offer])))
    return F.flatten(F.transform(prices, lambda p: _or_empty(p["Amount"])))


def has_track(disc: Column) -> Column:
    return F.coalesce(F.size(disc["Track"]), F.lit(0)) > 0


def item_discs(item: Column) -> Column:
    """The Disc children of the item's first Tracks element (empty if none)."""
    return _or_empty(F.try_element_at(item["Tracks"], F.lit(1))["Disc"])


def kept_disc_count(discs: Column) -> Column:
    """Discs from the first up to, not including, the first with no Track."""
    first_empty = F.array_position(F.transform(discs, has_track), False)
    return F.when(first_empty == 0, F.size(discs)).otherwise(first_empty - 1).cast("int")


def scan_items(parsed: DataFrame) -> DataFrame:
    """One row per item of well-formed pages with the right root.

    Columns: page_id, file_path, fetched_at, position (1-based, in document
    order across all Items elements) and ``item`` (the parsed struct).
    """
    # No Filter here: Spark would push it below the projection and parse the
    # page again for the condition. An unreadable page explodes nothing.
    readable = F.col("well_formed") & (F.col("root") == F.lit(ROOT_ELEMENT))
    return parsed.select(
        "page_id",
        "file_path",
        "fetched_at",
        F.posexplode(F.when(readable, document_items(F.col("doc")))).alias("_pos", "item"),
    ).select(
        "page_id", "file_path", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), "item"
    )


def item_fields(items: DataFrame) -> DataFrame:
    """Each item's scalar fields as the loader reads them, plus its discs.

    Texts are the first element in document order, untrimmed, null when
    missing; amounts and the declared disc count are integers allowing
    surrounding white space and a sign.
    """
    item = F.col("item")
    discs = item_discs(item)
    kept = kept_disc_count(discs)
    usable = kept > 0
    return items.select(
        "page_id",
        "file_path",
        "fetched_at",
        "position",
        first_text(item["ASIN"]).alias("asin"),
        first_text(attribute_texts(item, "Artist")).alias("artist"),
        first_text(attribute_texts(item, "Title")).alias("title"),
        first_text(attribute_texts(item, "Label")).alias("label"),
        parse_integer(first_text(amount_texts(item, "LowestNewPrice")), "bigint").alias("new_cents"),
        parse_integer(first_text(amount_texts(item, "LowestUsedPrice")), "bigint").alias("used_cents"),
        parse_integer(first_text(attribute_texts(item, "NumberOfDiscs")), "int").alias("declared_discs"),
        usable.alias("usable"),
        F.when(usable, kept).otherwise(F.lit(0)).alias("kept_discs"),
        (F.size(discs) - F.when(usable, kept).otherwise(F.lit(0))).cast("int").alias("dropped_discs"),
        F.when(usable, F.slice(discs, 1, kept)).otherwise(F.array().cast(T.ArrayType(_DISC))).alias("discs"),
    )


def page_status(parsed: DataFrame) -> DataFrame:
    """Whether each page can be loaded, and why not.

    ``malformed`` (not a well-formed document), ``wrong_root`` (root is not
    ItemSearchResponse) and ``no_usable_item`` (no item whose first disc has
    a track) are tested in that order.
    """
    usable_somewhere = F.exists(
        document_items(F.col("doc")), lambda i: F.coalesce(has_track(F.try_element_at(item_discs(i), F.lit(1))), F.lit(False))
    )
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("root") != F.lit(ROOT_ELEMENT), F.lit("wrong_root"))
        .when(~usable_somewhere, F.lit("no_usable_item"))
    )
    return parsed.select(
        "page_id",
        "file_path",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def unnest_discs(fields: DataFrame) -> DataFrame:
    """One row per kept disc of each usable item, number raw, with its track count."""
    return fields.where("usable").select(
        "page_id", "position", F.posexplode("discs").alias("_d", "disc")
    ).select(
        "page_id",
        "position",
        (F.col("_d") + 1).cast("int").alias("disc_seq"),
        _as_written(F.col("disc._Number")).alias("disc_number_raw"),
        F.size("disc.Track").cast("int").alias("tracks"),
    )


def unnest_tracks(fields: DataFrame) -> DataFrame:
    """One row per track of each usable item's kept discs, numbers raw."""
    discs = fields.where("usable").select(
        "page_id", "position", F.posexplode("discs").alias("_d", "disc")
    )
    return discs.select(
        "page_id",
        "position",
        (F.col("_d") + 1).cast("int").alias("disc_seq"),
        _as_written(F.col("disc._Number")).alias("disc_number_raw"),
        F.posexplode("disc.Track").alias("_t", "track"),
    ).select(
        "page_id",
        "position",
        "disc_seq",
        (F.col("_t") + 1).cast("int").alias("track_seq"),
        "disc_number_raw",
        _as_written(F.col("track._Number")).alias("track_number_raw"),
        track_title(F.col("track")).alias("title"),
    )
