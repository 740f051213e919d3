"""Personal data in texts: strict rules, and boosted trees for what they miss.

Four strict rules find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find is always reported. Two generous generators also
propose every long run of digits and everything around an at sign. Boosted
trees learn how format and context tell personal data: from proposals that agree
with a strict finding, and from strict findings rewritten in ways that the rules
miss, such as a phone number without its plus sign. A threshold calibrated on
all other proposals selects which of them are reported too. Everything, the
trees included, is evaluated with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.session import new_work_dir

# Repeats are possessive and matches start where a run starts: the same
# matches as with the plain patterns, in linear time on any text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
ADDRESS = r"(?<!\S)[^\s@]++@[^\s@]++"

IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
CUE = r"(?i)(phone|tel|call|fax|mobil|mail|contact|card|visa|account|ssn|\bip\b)"

KINDS = ("email", "ip", "card", "phone")
FEATURES = ("length", "digits", "letters", "gaps", "dots", "groups", "plus", "bracket", "at", "cue", "word_after")
#: The trees are fitted on at most this many proposals.
TRAINING_PROPOSALS = 20_000
#: Share of rewritten findings among those selected, rewritten or without a strict finding, outside the training sample.
PRECISION = 0.98

_FOUND = "struct<begin:int,end:int,value:string,before:string>"
_PROPOSAL = f"struct<kind:string,begin:int,end:int,{','.join(f'{f}:double' for f in FEATURES)}>"
_BLOCK = 64


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate an expression once and use it many times."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(
    items: Column, weight: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
    result: Callable[[Column, Column], Column], result_type: str,
) -> Column:
    """One result for each item, from the combined weights of all items before it and the item.

    Spark copies the state of an aggregation at each step, results gathered so
    far included. So only blocks of items gather results; each block starts
    from the combined weights of the blocks before it.
    """
    total = lambda values: F.aggregate(values, F.lit(0), combine)
    none = F.array().cast(f"array<{result_type}>")

    def results(block: Column, before: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(before.alias("before"), none.alias("found")),
            lambda s, x: F.struct(
                combine(s["before"], weight(x)).alias("before"), F.concat(s["found"], F.array(result(s["before"], x))).alias("found")
            ),
            lambda s: s["found"],
        )

    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(whole, n * _BLOCK + 1, F.lit(_BLOCK)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: total(F.transform(block, weight)))
        return _named(totals, lambda t: F.flatten(F.transform(blocks, lambda block, n: results(block, total(F.slice(t, F.lit(1), n))))))

    return _named(items, lambda whole: _named(cut(whole), joined))


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, with their places in characters."""
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )

    def found(at: Column, part: Column) -> Column:
        begin = at + F.length(part["gap"])
        return F.struct(
            begin.alias("begin"), (begin + F.length(part["value"])).alias("end"), part["value"].alias("value"),
            F.substring(part["gap"], -24, 24).alias("before"),
        )

    # What follows the last match has no value.
    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))
    return F.filter(_running(parts, length, lambda a, b: a + b, found, _FOUND), lambda x: x["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _strict(text: Column) -> dict[str, Column]:
    """Strict findings by kind."""
    card = lambda x: F.length(_digits(x["value"])).between(16, 19) & passes_luhn(_digits(x["value"]))
    none = F.array().cast(f"array<{_FOUND}>")
    return {
        "email": F.when(F.contains(text, F.lit("@")), located(text, EMAIL)).otherwise(none),
        "ip": F.filter(located(text, IP), lambda x: x["value"].rlike(IP_VALUE)),
        "card": F.filter(located(text, CARD), card),
        "phone": F.when(
            F.contains(text, F.lit("+")),
            F.filter(located(text, PHONE), lambda x: F.length(_digits(x["value"])).between(8, 15)),
        ).otherwise(none),
    }


def _count(value: Column, pattern: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))


def _described(x: Column, kind: str) -> Column:
    """A proposal with its features."""
    value = x["value"]
    features = {
        "length": F.length(value),
        "digits": _count(value, "[0-9]"),
        "letters": _count(value, "[A-Za-z]"),
        "gaps": _count(value, r"[\s-]"),
        "dots": _count(value, r"\."),
        "groups": F.size(F.split(value, r"[^0-9A-Za-z]+")),
        "plus": F.startswith(value, F.lit("+")).cast("int"),
        "bracket": F.contains(value, F.lit("(")).cast("int"),
        "at": F.contains(value, F.lit("@")).cast("int"),
        "cue": x["before"].rlike(CUE).cast("int"),
        "word_after": x["before"].rlike(r"[\w=\"'#/]$").cast("int"),
    }
    return F.struct(
        F.lit(kind).alias("kind"), x["begin"].alias("begin"), x["end"].alias("end"), *[features[f].cast("double").alias(f) for f in FEATURES]
    )


def _rewritten(x: Column) -> Column:
    """A strict number as a proposal that the strict rules would miss: no plus sign, other separators."""
    value = F.translate(F.ltrim(x["value"], F.lit("+")), " -", "-/")
    return _described(F.struct(x["begin"].alias("begin"), x["end"].alias("end"), value.alias("value"), x["before"].alias("before")), "number")


def _compared(proposals: Column, strict: Column) -> Column:
    """Proposals (``p``) with ``agrees``: whether one overlaps a strict span.

    One pass over both, sorted: a proposal overlaps if, of the spans that begin
    before its end, the one that reaches furthest ends after its begin.
    """
    event = lambda at, order, reach, p: F.struct(at.alias("at"), F.lit(order).alias("order"), reach.alias("reach"), p.alias("p"))
    events = F.concat(
        F.transform(proposals, lambda p: event(p["end"], 0, p["begin"], p)),
        F.transform(strict, lambda s: event(s["begin"], 1, s["end"], F.lit(None).cast(_PROPOSAL))),
    )

    reach = lambda e: F.when(e["order"] == 1, e["reach"]).otherwise(0)
    result = lambda furthest, e: F.struct(e["p"].alias("p"), (furthest > e["reach"]).alias("agrees"))
    compared = _running(F.sort_array(events), reach, lambda a, b: F.greatest(a, b), result, f"struct<p:{_PROPOSAL},agrees:boolean>")
    return F.filter(compared, lambda x: x["p"].isNotNull())


def _tree(node, proposal: Column) -> Column:
    """A fitted regression tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        proposal[FEATURES[split.featureIndex()]] <= split.threshold(), _tree(node.leftChild(), proposal)
    ).otherwise(_tree(node.rightChild(), proposal))


def _margin(model: GBTClassificationModel, proposal: Column) -> Column:
    trees = [F.lit(w) * _tree(t._java_obj.rootNode(), proposal) for w, t in zip(model.treeWeights, model.trees)]
    return reduce(Column.__add__, trees)


def _selector(proposals: DataFrame, precision: float, limit: int):
    """Fit trees and threshold; returns a condition on a proposal, or None without examples of both sorts.

    ``proposals`` has a column ``p`` with features, and ``sort``: "strict" if it
    overlaps a strict finding, "rewritten", or "other".
    """
    lots = proposals.withColumn("lot", F.xxhash64("p"))
    chosen = lots.orderBy("lot").limit(limit)
    last = chosen.agg(F.max("lot")).first()[0]
    training = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(
        chosen.where("pmod(lot, 4) != 0").select("p.*", (F.col("sort") != "other").cast("double").alias("label"))
    )
    if training.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(training)
    # Precision above each possible threshold, from counts in at most 101 steps of the probability.
    probability = lambda p: 1 / (1 + F.exp(-2 * _margin(model, p)))
    held_out = lots.where(((F.col("lot") > last) | (F.pmod("lot", F.lit(4)) == 0)) & (F.col("sort") != "strict"))
    counts = held_out.groupBy(F.floor(probability(F.col("p")) * 100).alias("step")).agg(
        F.count("*"), F.count_if(F.col("sort") == "rewritten")
    ).collect()
    threshold, total, right = None, 0, 0
    for step, count, good in sorted(counts, reverse=True):
        total, right = total + count, right + good
        if right >= precision * total:
            threshold = step / 100
    return None if threshold is None else lambda p: probability(p) >= threshold


def personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    precision: float = PRECISION,
    training_proposals: int = TRAINING_PROPOSALS,
) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: ``<id_column>`` and ``spans``, an array of
    (kind, begin, end) in characters, end exclusive. Spans of the kinds email,
    ip, card and phone come from the strict rules, leftmost first and without
    overlap within a kind. ``number`` and ``address`` are further spans the
    trees select; they never overlap a strict one. Spans are ordered by kind
    as named here, then by place. A null text counts as empty and has none;
    null ids and repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'personal-data')}/found"
    text = F.coalesce(F.col("text"), F.lit(""))
    proposals = F.concat(
        F.transform(located(text, NUMBER), lambda x: _described(x, "number")),
        F.when(
            F.contains(text, F.lit("@")), F.transform(located(text, ADDRESS), lambda x: _described(x, "address"))
        ).otherwise(F.array()),
    )
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).select(
        "id", F.struct(*[c.alias(k) for k, c in _strict(text).items()]).alias("strict"), proposals.alias("proposed")
    )
    plain = lambda kind: F.transform(
        F.col("strict")[kind], lambda x: F.struct(F.lit(kind).alias("kind"), x["begin"].alias("begin"), x["end"].alias("end"))
    )
    rewritten = F.transform(F.concat("strict.card", "strict.phone"), _rewritten)
    found.select("id", F.concat(*map(plain, KINDS)).alias("strict"), "proposed", rewritten.alias("rewritten")).select(
        "id", "strict", _compared(F.col("proposed"), F.col("strict")).alias("proposed"), "rewritten"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    examples = found.select(F.explode("proposed").alias("x")).select("x.p", F.when(F.col("x.agrees"), "strict").otherwise("other").alias("sort"))
    examples = examples.union(found.select(F.explode("rewritten").alias("p"), F.lit("rewritten").alias("sort")))
    selected = _selector(examples, precision, training_proposals)
    more = F.array().cast("array<struct<kind:string,begin:int,end:int>>")
    if selected:
        chosen = F.filter("proposed", lambda x: ~x["agrees"] & selected(x["p"]))
        chosen = F.transform(chosen, lambda x: F.struct(x["p"]["kind"].alias("kind"), x["p"]["begin"].alias("begin"), x["p"]["end"].alias("end")))
        of_kind = lambda kind: F.filter(chosen, lambda x: x["kind"] == kind)
        more = F.concat(of_kind("number"), of_kind("address"))
    return found.select(F.col("id").alias(id_column), F.concat("strict", more).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where it is."""
    found = personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
