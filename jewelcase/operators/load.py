"""Loading parsed items into the catalog, accepting or rejecting each whole.

An item is decided as one nested row before anything is exploded, so a
rejected item leaves no CD, disc or track row behind. Outcomes:

* ``skipped``: the item's first disc has no track; the loader passes over
  such items silently;
* ``rejected``: some rule fails (all failing rules are listed in
  ``reasons``), or an item with the same ASIN is already stored or was
  accepted earlier in load order (``duplicate_asin``);
* ``accepted``: the CD, its kept discs and their tracks are added.

Only discs up to the first disc without tracks are kept and checked; later
ones are dropped (and counted). Load order is (fetched_at, file_path,
page_id, position): pages by fetch time, items in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.keys import asin_key
from jewelcase.functions.money import from_cents
from jewelcase.functions.text import parse_integer
from jewelcase.schema import ASIN_LENGTH, MAX_PRICE_CENTS, TEXT_LENGTH
from jewelcase.sources.xml_pages import track_title

ORDER = ["fetched_at", "file_path", "page_id", "position"]


def _strict_number(text: Column) -> Column:
    """A disc or track Number attribute: digits only, no padding."""
    return parse_integer(text, "int", allow_padding=False)


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _rule(condition: Column, reason: str) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(reason))


def item_reasons(fields: DataFrame) -> DataFrame:
    """Add ``reasons``: every rule a usable item breaks (empty if none)."""
    discs = F.col("discs")
    disc_numbers = F.transform(discs, lambda d: _strict_number(d["_Number"]))
    tracks = F.flatten(F.transform(discs, lambda d: F.coalesce(d["Track"], F.array())))
    price_ok = lambda c: c.isNotNull() & (c >= 0) & (c <= MAX_PRICE_CENTS)
    rules = [
        _rule(_missing(F.col("asin")), "missing_asin"),
        _rule(F.length(asin_key("asin")) > ASIN_LENGTH, "asin_too_long"),
    ]
    for name in ("artist", "title", "label"):
        rules.append(_rule(_missing(F.col(name)), f"missing_{name}"))
        rules.append(_rule(F.length(name) > TEXT_LENGTH, f"{name}_too_long"))
    rules += [
        _rule(~price_ok(F.col("new_cents")), "bad_new_price"),
        _rule(~price_ok(F.col("used_cents")), "bad_used_price"),
        _rule(F.exists(disc_numbers, lambda n: n.isNull() | (n <= 0)), "bad_disc_number"),
        _rule(F.size(F.array_distinct(disc_numbers)) != F.size(disc_numbers), "duplicate_disc_number"),
        _rule(
            F.exists(tracks, lambda t: _strict_number(t["_Number"]).isNull() | (_strict_number(t["_Number"]) <= 0)),
            "bad_track_number",
        ),
        _rule(F.exists(tracks, lambda t: _missing(track_title(t))), "missing_track_title"),
        _rule(F.exists(tracks, lambda t: F.length(track_title(t)) > TEXT_LENGTH), "track_title_too_long"),
        _rule(
            F.exists(
                discs,
                lambda d: F.size(
                    F.array_distinct(
                        F.transform(d["Track"], lambda t: F.struct(_strict_number(t["_Number"]), track_title(t)))
                    )
                )
                != F.size(d["Track"]),
            ),
            "duplicate_track",
        ),
    ]
    return fields.withColumn(
        "reasons", F.when(F.col("usable"), F.array_compact(F.array(*rules))).otherwise(F.array().cast("array<string>"))
    )


def decide_items(stored_cd: DataFrame, fields: DataFrame) -> DataFrame:
    """Every item with ``status`` and ``reasons``.

    Among valid items, the first per ASIN in load order wins unless the ASIN
    is already stored. The first is found with a ``min`` over the order
    columns, which aggregates partially per partition; winners are joined
    back on the item's own identity (page, position), so an ASIN offered by
    very many items does not pile up in one join partition.
    """
    decided = item_reasons(fields).withColumn("_key", asin_key("asin"))
    valid = decided.where(F.col("usable") & (F.size("reasons") == 0))
    stored_keys = stored_cd.select(asin_key("asin").alias("_key"))
    winners = (
        valid.groupBy("_key")
        .agg(F.min(F.struct(*ORDER)).alias("_first"))
        .join(stored_keys, "_key", "left_anti")
        .select(
            F.col("_first.page_id").alias("page_id"),
            F.col("_first.position").alias("position"),
            F.lit(True).alias("_wins"),
        )
    )
    decided = decided.join(winners, ["page_id", "position"], "left")
    valid_now = F.col("usable") & (F.size("reasons") == 0)
    status = (
        F.when(~F.col("usable"), F.lit("skipped"))
        .when(valid_now & F.col("_wins").isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    reasons = F.when(
        valid_now & F.col("_wins").isNull(), F.array(F.lit("duplicate_asin"))
    ).otherwise(F.col("reasons"))
    return decided.withColumn("status", status).withColumn("reasons", reasons).drop("_wins", "_key")


def item_outcomes(decided: DataFrame) -> DataFrame:
    """Add ``outcomes``: the item's status and, if rejected, the catalog rules it breaks.

    The rules have the names the checks of stored tables use; ``cd_key`` means that
    another item or a stored CD has the ASIN. A missing number breaks no key rule.
    """
    discs, prices = F.col("discs"), [F.col("new_cents"), F.col("used_cents")]
    numbers = F.transform(discs, lambda d: _strict_number(d["_Number"]))
    in_disc = lambda d: F.transform(
        d["Track"], lambda t: F.struct(_strict_number(t["_Number"]).alias("number"), track_title(t).alias("title"))
    )
    tracks = F.flatten(F.transform(discs, in_disc))
    texts = [F.col(c) for c in ("artist", "title", "label")]
    repeats = lambda values: F.size(F.array_distinct(values)) < F.size(values)
    any_of = lambda conditions: F.greatest(*[F.coalesce(c, F.lit(False)) for c in conditions])
    rules = {
        "required": any_of(
            [_missing(c) for c in (F.col("asin"), *texts)]
            + [p.isNull() for p in prices]
            + [F.exists(numbers, lambda n: n.isNull())]
            + [F.exists(tracks, lambda t: t["number"].isNull() | _missing(t["title"]))]
        ),
        "domain": any_of(
            [F.length(asin_key("asin")) > ASIN_LENGTH, F.exists(tracks, lambda t: F.length(t["title"]) > TEXT_LENGTH)]
            + [F.length(c) > TEXT_LENGTH for c in texts]
            + [p > MAX_PRICE_CENTS for p in prices]
        ),
        "price": any_of([p < 0 for p in prices]),
        "disc_number": F.exists(numbers, lambda n: n <= 0),
        "track_number": F.exists(tracks, lambda t: t["number"] <= 0),
        "disc_key": repeats(F.array_compact(numbers)),
        "track_key": F.exists(discs, lambda d: repeats(F.filter(in_disc(d), lambda t: t["number"].isNotNull()))),
        "cd_key": F.array_contains("reasons", "duplicate_asin"),
    }
    broken = F.array_compact(F.array(*[_rule(condition, name) for name, condition in rules.items()]))
    status = F.array("status")
    return decided.withColumn(
        "outcomes", F.when(F.col("status") == F.lit("rejected"), F.concat(status, broken)).otherwise(status)
    )


_OUTPUT_FIELDS = [
    ("page_id", "bigint"),
    ("file_path", "string"),
    ("position", "int"),
    ("status", "string"),
    ("reasons", "array<string>"),
    ("kept_discs", "int"),
    ("dropped_discs", "int"),
    ("asin", "string"),
    ("artist", "string"),
    ("label", "string"),
    ("title", "string"),
    ("low_used_price", "decimal(6,2)"),
    ("low_new_price", "decimal(6,2)"),
    ("cd_asin", "string"),
    ("number", "int"),
    ("disc_number", "int"),
]


def _output_row(kind: str, **values: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        *[(values[n] if n in values else F.lit(None)).cast(t).alias(n) for n, t in _OUTPUT_FIELDS],
    )


def load_outputs(decided: DataFrame, swap_title_label: bool = False) -> DataFrame:
    """Audit rows and new cd, disc and track rows from one pass over items.

    Each item becomes an array of output rows (its audit row, and for an
    accepted item its CD, disc and track rows), which ``inline`` flattens;
    ``kind`` is 'audit', 'cd', 'disc' or 'track' and each kind fills its
    own columns. Written partitioned by ``kind``, each ``kind=`` folder
    reads as its table. ``swap_title_label`` stores the item's title as the
    CD's label and its label as the title, matching catalogs loaded by an
    older loader that bound the two the other way round.
    """
    accepted = F.col("status") == F.lit("accepted")
    key = asin_key("asin")
    audit = _output_row(
        "audit",
        page_id=F.col("page_id"),
        file_path=F.col("file_path"),
        position=F.col("position"),
        status=F.col("status"),
        reasons=F.col("reasons"),
        kept_discs=F.col("kept_discs"),
        dropped_discs=F.col("dropped_discs"),
        asin=F.col("asin"),
    )
    cd = _output_row(
        "cd",
        asin=key,
        artist=F.col("artist"),
        label=F.col("title") if swap_title_label else F.col("label"),
        title=F.col("label") if swap_title_label else F.col("title"),
        low_used_price=from_cents("used_cents"),
        low_new_price=from_cents("new_cents"),
    )
    discs = F.transform("discs", lambda d: _output_row("disc", cd_asin=key, number=_strict_number(d["_Number"])))
    tracks = F.flatten(
        F.transform(
            "discs",
            lambda d: F.transform(
                F.coalesce(d["Track"], F.array()),
                lambda t: _output_row(
                    "track",
                    cd_asin=key,
                    disc_number=_strict_number(d["_Number"]),
                    title=track_title(t),
                    number=_strict_number(t["_Number"]),
                ),
            ),
        )
    )
    rows = F.when(accepted, F.concat(F.array(audit, cd), discs, tracks)).otherwise(F.array(audit))
    return decided.select(F.inline(rows))
