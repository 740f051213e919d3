"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A document is the multiset of its runs of five words (lower case, punctuation
aside). Each occurrence of a shingle is a region at which darts arrive at
hashed random times. Every dart belongs to one coordinate of the signature,
and the earliest dart of each coordinate is kept, so two documents agree in a
coordinate with a chance equal to their weighted Jaccard similarity. Only the
few darts up to the time that fills all coordinates are thrown, so a signature
costs about as much as reading the text, however many coordinates it has.

Signatures are cut into bands; documents sharing a band meet in a bucket. Each
bucket compares its members with its best connected member, the likely
original, instead of with each other, and every compared pair is verified on
the whole shingle sets. Members of larger buckets that stay in different classes
meet again in narrow buckets of two bands each, where mostly true partners are
left. There they are compared with a few members picked by hash, anew in every
bucket, which also links copies of copies that have grown apart from the
original.

These two passes settle most documents of a large group in few comparisons. The
pairs they leave out are found exactly. Shingles are put in one order, first those
that a single class has, then the rare ones, last the frequent ones. Two similar
documents have many shingles in common, so the first one they share has at least
that many behind it in both. Only documents of different classes that meet at such
a shingle are compared. Text that a template gives to very many documents lies too
far back to bring them together. Classes are the connected components of all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.components import connected_components
from jewelcase.session import new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 32
ROWS = 6
#: Narrow buckets combine each band with those so many places on.
NARROW = (1, 2, 3)
#: Members of a narrow bucket that all others of it are compared with.
PICKED = 4


def dart_signatures(items: np.ndarray, row: np.ndarray, rows: int, size: int, spare: float = 3.0) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for texts 0 to rows - 1.

    ``items`` are distinct hashes per text. Texts without items get zeros.
    Darts hit an item at the times of a Poisson process that depends on the
    item alone, so a dart is the same in every text that has the item.
    """
    signature = np.full(rows * size, np.iinfo(np.uint64).max, np.uint64)
    weight = np.bincount(row, minlength=rows)
    until = size * (math.log(size) + spare) / np.maximum(weight, 1)
    item, owner, time, nth, width = items, row, np.zeros(items.size), 0, 1
    while item.size:
        turn = (np.arange(nth, nth + width, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
        dart = W.mix(item[:, None] + turn[None, :])
        gap = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        arrival = time[:, None] + np.cumsum(gap, axis=1)
        hit = arrival < until[owner][:, None]
        chosen = W.mix(dart[hit] ^ np.uint64(0xE7037ED1A0B428DB))
        slot = np.repeat(owner, hit.sum(axis=1)) * size + (chosen % np.uint64(size)).astype(np.int64)
        # A non-negative float32 sorts as its bits do: time first, then the dart's own bits.
        when = arrival[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(signature, slot, (when << np.uint64(32)) | (chosen >> np.uint64(32)))
        more = hit[:, -1]
        item, owner, time = item[more], owner[more], arrival[more, -1]
        nth += width
        width = min(256, max(1, nth // 4), max(1, (1 << 20) // max(1, item.size)))
    signature = signature.reshape(rows, size)
    signature[weight == 0] = 0
    unfilled = np.flatnonzero((signature == np.iinfo(np.uint64).max).any(axis=1))
    if unfilled.size:
        again = np.isin(row, unfilled)
        signature[unfilled] = dart_signatures(
            items[again], np.searchsorted(unfilled, row[again]), unfilled.size, size, 2 * spare + 3
        )
    return signature


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key for each band of each signature."""
    parts = signature.reshape(-1, bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x8EBC6AF09C88C6E3)
    for j in range(rows):
        total = W.mix(total + parts[:, :, j])
    return total


def _items(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the texts' word sequences, and their counted shingles with text numbers."""
    found, first = W.split_words(pc.utf8_lower(texts), W.PLAIN_WORDS)
    items, row = W.counted_items(*W.shingles(found, first, shingle_words))
    return W.sequence_keys(found, first), items, row


def _sketch(batches: Iterable[pa.RecordBatch], shingle_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        keys, items, row = _items(part.column("text"), shingle_words)
        buckets = band_keys(dart_signatures(items, row, keys.size, bands * rows), bands, rows)
        offsets = np.arange(keys.size + 1, dtype=np.int32) * bands
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(offsets, buckets.view(np.int64).reshape(-1)),
            ],
            ["id", "content", "buckets"],
        )


def _shingle_sets(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        keys, items, row = _items(part.column("text"), shingle_words)
        ends = np.cumsum(np.bincount(row, minlength=keys.size))[:-1]
        sets = [np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for x in np.split(items, ends)]
        same = pa.array(keys.view(np.int64) == part.column("content").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [part.column("content"), pa.array(sets, pa.binary())], ["content", "items"]
        ).filter(same)


def _single_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.text_slices([batch], "items"):
            sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in part.column("items")]
            sizes = np.array([x.size for x in sets])
            nth = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("content").take(nth),
                    part.column("component").take(nth),
                    pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate(sets).astype(np.int64)),
                ],
                ["content", "component", "size", "shingle"],
            )


def _verified(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for a, b in zip(batch.column("a_items"), batch.column("b_items")):
            x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            if min(x.size, y.size) < threshold * max(x.size, y.size):
                near.append(False)
                continue
            both = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            near.append(common >= threshold * (x.size + y.size - common))
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Give every row the class of near-duplicates it belongs to.

    Returns one row per input row: ``<id_column>``, ``class_id`` (the smallest
    id in its class) and ``class_rows`` (how many rows the class has). Two
    texts are linked when the weighted Jaccard similarity of their shingles is
    ``threshold`` or more. With the default bands a pair shares no bucket, and
    can be missed, with a chance below 1 in 10,000; of the pairs that share one
    none is missed, however large the bucket. Texts that differ only in case, punctuation or white space
    are copies. Texts without any word (null, empty, punctuation alone) are
    copies of each other. Rows with a null id get the class of
    their text like any other. Other columns are ignored. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = _written(
        texts.mapInArrow(
            lambda batches: _sketch(batches, shingle_words, bands, rows),
            f"id {id_type}, content bigint, buckets array<bigint>",
        ),
        f"{work}/sketches",
    )
    distinct = sketches.groupBy("content").agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
    members = distinct.where("content != 0").select("content", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = _written(members.join(shared, "bucket"), f"{work}/members-0")
    # How often a text meets others; copies with small changes meet their original most.
    degree = members.groupBy("content").agg(F.sum("count").alias("met"))
    members = _written(members.drop("count").join(degree, "content"), f"{work}/members-1")
    carriers = sketches.groupBy("content").agg(F.min("id").alias("id")).join(degree.select("content"), "content")
    items = _written(
        texts.join(carriers, texts["id"].eqNullSafe(carriers["id"]))
        .select("content", "text")
        .mapInArrow(lambda batches: _shingle_sets(batches, shingle_words), "content bigint, items binary")
        .dropDuplicates(["content"]),
        f"{work}/items",
    )
    pairs = _written(_centre_pairs(members).distinct(), f"{work}/pairs-0")
    links = _written(_verify(pairs, items, threshold), f"{work}/links-0")
    classes = connected_components(links, f"{work}/components-0")
    parted = (
        members.join(classes, F.col("content") == F.col("node"), "left")
        .select("bucket", "content", "met", F.coalesce("component", "content").alias("component"))
    )
    unsettled = (
        parted.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        .where("low != high and size > 2")
        .select("bucket")
    )
    again = parted.join(unsettled, "bucket").select("content", "component").distinct()
    narrow = F.array(*[F.xxhash64(F.col("buckets")[i], F.col("buckets")[(i + j) % bands]) for j in NARROW for i in range(bands)])
    members = distinct.join(again, "content").select("content", "component", F.explode(narrow).alias("bucket"))
    more = _picked_pairs(members).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _written(_verify(more, items, threshold), f"{work}/links-1")
    links = links.union(more)
    classes = connected_components(links, f"{work}/components-1")
    parted = again.select("content").join(classes, F.col("content") == F.col("node"), "left").select(
        "content", F.coalesce("component", "content").alias("component")
    )
    rest = _written(_parted_pairs(parted.join(items, "content"), threshold, f"{work}/shingles"), f"{work}/pairs-2")
    rest = _written(_verify(rest, items, threshold), f"{work}/links-2")
    if not rest.isEmpty():
        classes = connected_components(links.union(rest), f"{work}/components-2")
    labelled = sketches.select("id", "content").join(classes, sketches["content"] == classes["node"], "left").select(
        "id", F.coalesce("component", "content").alias("component")
    )
    named = labelled.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_rows"))
    return labelled.join(named, "component").select(F.col("id").alias(id_column), "class_id", "class_rows")


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's most often met one, as ``a`` < ``b``."""
    hubs = members.groupBy("bucket").agg(F.min(F.struct((-F.col("met")).alias("order"), "content")).alias("hub"))
    return members.join(hubs, "bucket").where("content != hub.content").select(*_ordered("content", "hub.content"))


def _picked_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with those picked by hash that are in other classes so far."""
    picks = [
        F.min(F.struct(F.xxhash64("bucket", "content", F.lit(n)).alias("order"), "content", "component")) for n in range(PICKED)
    ]
    hubs = members.groupBy("bucket").agg(F.array(*picks).alias("hubs"), F.count("*").alias("size")).where("size > 1")
    others = F.filter("hubs", lambda hub: hub["component"] != F.col("component"))
    return (
        members.join(hubs, "bucket")
        .select("content", F.explode(others).alias("hub"))
        .select(*_ordered("content", "hub.content"))
    )


def _parted_pairs(members: DataFrame, threshold: float, path: str) -> DataFrame:
    """All pairs of different components that can be similar enough, as ``a`` < ``b``.

    Sets of x and y shingles that are similar enough have t / (1 + t) * (x + y) or
    more in common. In any one order of all shingles, the first that they share has
    so many from it to the end in both sets. Shingles of one component come first in
    the order used; they bring no pair together and needn't be ranked.
    """
    single = members.select("content", "component", "items").mapInArrow(
        _single_shingles, "content bigint, component bigint, size bigint, shingle bigint"
    )
    crossing = (
        single.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low != high")
        .select("shingle", "n")
    )
    from_end = Window.partitionBy("content").orderBy(F.desc("n"), "shingle")
    share = threshold / (1 + threshold)
    ranked = single.join(crossing, "shingle").withColumn("left", F.row_number().over(from_end))
    # A partner has at least ``threshold`` times as many shingles. The margin is for rounding.
    ranked = _written(ranked.drop("n").where(F.col("left") + 0.001 >= threshold * F.col("size")), path)
    smaller = ranked.where(F.col("left") + 0.001 >= 2 * share * F.col("size"))
    one, other = smaller.alias("one"), ranked.alias("other")
    common = share * (F.col("one.size") + F.col("other.size"))
    meet = (
        (F.col("one.shingle") == F.col("other.shingle"))
        & (F.col("one.component") != F.col("other.component"))
        & (F.col("one.size") <= F.col("other.size"))
        & (F.least("one.left", "other.left") + 0.001 >= common)
    )
    return one.join(other, meet).select(*_ordered("one.content", "other.content")).distinct()


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _verify(pairs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    side = lambda name: items.select(F.col("content").alias(name), F.col("items").alias(f"{name}_items"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "a_items", "b_items")
        .mapInArrow(lambda batches: _verified(batches, threshold), "a bigint, b bigint")
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, that have the smallest id of their class.

    An id that several rows share stays once. Rows without an id stay, as no
    other row can be named in their place.
    """
    kept = duplicate_classes(docs, id_column, text_column).select(F.col("class_id").alias(id_column)).distinct()
    named = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return named.unionByName(docs.where(F.col(id_column).isNull()))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))
