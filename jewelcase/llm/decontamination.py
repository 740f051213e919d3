"""Benchmark items inside training documents, by MinHash containment search.

A test item is far shorter than most documents, so the similarity of the two
whole texts says nothing. Items are therefore parted by size, and for each
size class a document is seen through overlapping windows about twice as long
as its largest item. Wherever an item occurs, one window holds it whole and is
at least a fifth of it by shingles, so the two share one of 48 MinHash values
with a chance above 0.9999.

Items of up to 16 shingles are looked up by their shingles instead, which
misses none: a text that holds enough of an item lacks so few of its shingles
that it has one of any few more. Candidates of both kinds are verified by
counting exactly which of the item's shingles the document holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.session import new_work_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 48
#: Items are searched in parts of about this many shingles; one part is sent to all tasks.
PART_SHINGLES = 2_000_000
#: Items of up to so many shingles are looked up by them; windows for larger ones are multiples of it.
SHORT_ITEM = 16

_FACTORS = (W.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the texts that have ``size`` words or more, in reading order."""
    found, first = W.split_words(pc.utf8_lower(texts), W.PLAIN_WORDS)
    items, row = W.shingles(found, first, size)
    enough = np.diff(first)[row] >= size
    return items[enough], row[enough]


def _item_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        items, row = _shingles(part.column("text"), size)
        ends = np.cumsum(np.bincount(row, minlength=part.num_rows))[:-1]
        sets = [np.unique(x) for x in np.split(items, ends)]
        yield pa.RecordBatch.from_arrays(
            [part.column("item"), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([x.size for x in sets], pa.int64())],
            ["item", "shingles", "size"],
        ).filter(pa.array([x.size > 0 for x in sets], pa.bool_()))


class ContainmentIndex:
    """Shingles of the short ones of a bounded set of items, and MinHash values of the others by size class."""

    def __init__(self, sets: list[np.ndarray], threshold: float, hashes: int = HASHES):
        self.sets, self.threshold, self.hashes = sets, threshold, hashes
        sizes = np.array([x.size for x in sets])
        self.short = self._rarest(np.flatnonzero(sizes <= SHORT_ITEM))
        self.classes = []
        below, step = SHORT_ITEM, 2 * SHORT_ITEM
        while below < sizes.max(initial=0):
            chosen = np.flatnonzero((sizes > below) & (sizes <= step))
            if chosen.size:
                self.classes.append((step, *self._values(chosen)))
            below, step = step, step * 2

    def _rarest(self, chosen: np.ndarray) -> tuple[W.HashTable, np.ndarray, np.ndarray]:
        """A table of shingles of which a text has one at least if it holds enough of an item, and their items.

        Of each item these are the shingles that the fewest other items have.
        """
        sets = [self.sets[i] for i in chosen]
        _, inverse, uses = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
        ends = np.cumsum([x.size for x in sets], dtype=np.int64)
        keys = []
        for x, used in zip(sets, np.split(uses[inverse], ends[:-1])):
            enough = np.count_nonzero(np.arange(1, x.size + 1) / x.size >= self.threshold)
            keys.append(x[np.argsort(used, kind="stable")[:enough]])
        return _owned(np.concatenate([*keys, np.empty(0, np.uint64)]), np.repeat(chosen, [x.size for x in keys]))

    def _values(self, chosen: np.ndarray) -> tuple[W.HashTable, np.ndarray, np.ndarray]:
        """A table of all MinHash values, and the items that have the n-th one."""
        low = np.array([[(_half(self.sets[i]) * f).min() for f in _FACTORS[: self.hashes]] for i in chosen])
        return _owned(_value_keys(low, np.arange(self.hashes)).reshape(-1), np.repeat(chosen, self.hashes))

    def search(self, shingles: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, containment) for every item of which a text holds enough shingles."""
        if shingles.size == 0:
            return
        half = _half(shingles)
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        count = np.diff(first, append=row.size)
        table, owners, bounds = self.short
        number = table.find(shingles)
        at = np.flatnonzero(number >= 0)
        found = set()
        for t, n in zip(np.searchsorted(first, at, side="right") - 1, number[at]):
            found.update((int(t), int(i)) for i in owners[bounds[n] : bounds[n + 1]])
        blocks = -(-count // SHORT_ITEM)
        text = np.repeat(np.arange(first.size), blocks)
        nth = np.arange(text.size) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begins = first[text] + nth * SHORT_ITEM
        for j in range(self.hashes if self.classes else 0):
            smallest = np.minimum.reduceat(half * _FACTORS[j], begins)
            for step, table, owners, bounds in self.classes:
                starts = np.flatnonzero(nth % (step // SHORT_ITEM) == 0)
                low, owner = np.minimum.reduceat(smallest, starts), text[starts]
                # A window is two neighbouring blocks of one text.
                low[:-1] = np.where(owner[1:] == owner[:-1], np.minimum(low[:-1], low[1:]), low[:-1])
                number = table.find(_value_keys(low, j))
                for at in np.flatnonzero(number >= 0):
                    n = number[at]
                    found.update((int(owner[at]), int(i)) for i in owners[bounds[n] : bounds[n + 1]])
        held, of = np.empty(0, np.uint64), -1
        for t, i in sorted(found):
            if t != of:
                held, of = np.unique(shingles[first[t] : first[t] + count[t]]), t
            at = np.minimum(np.searchsorted(held, self.sets[i]), held.size - 1)
            share = float(np.count_nonzero(held[at] == self.sets[i])) / self.sets[i].size
            if share >= self.threshold:
                yield int(row[first[t]]), i, share


def _owned(keys: np.ndarray, owners: np.ndarray) -> tuple[W.HashTable, np.ndarray, np.ndarray]:
    """A table of the distinct keys, all owners by key, and where those of the n-th key begin."""
    keys, inverse = np.unique(keys, return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    return W.HashTable(keys), owners[order], np.searchsorted(inverse[order], np.arange(keys.size + 1))


def _half(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _value_keys(low: np.ndarray, j: np.ndarray | int) -> np.ndarray:
    return W.mix(low.astype(np.uint64) | (np.asarray(j, np.uint64) + np.uint64(1)) << np.uint64(32))


def _matches(batches: Iterable[pa.RecordBatch], index: ContainmentIndex, ids: pa.Array, size: int):
    for part in W.text_slices(batches):
        hits = list(index.search(*_shingles(part.column("text"), size)))
        if hits:
            texts, items, shares = zip(*hits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(texts)), ids.take(pa.array(items)), pa.array(shares, pa.float64())],
                ["doc", "item", "share"],
            )


def _without(batches: Iterable[pa.RecordBatch], index: ContainmentIndex, column: str, size: int):
    for part in W.text_slices(batches, column):
        clean = np.ones(part.num_rows, bool)
        clean[[text for text, _, _ in index.search(*_shingles(part.column(column), size))]] = False
        yield part.filter(pa.array(clean))


def _indexes(benchmark: DataFrame, item_column: str, text_column: str, threshold: float, size: int, part_shingles: int) -> Iterator:
    """Indexes of all items in parts of bounded size, each with the items' ids, sent to all tasks."""
    spark = benchmark.sparkSession
    path = f"{new_work_dir(spark, 'benchmark-items')}/items"
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text"))
    schema = f"item {items.schema['item'].dataType.simpleString()}, shingles binary, size bigint"
    items.mapInArrow(lambda batches: _item_sets(batches, size), schema).write.parquet(path)
    sets = spark.read.schema(schema).parquet(path)
    parts = -(-(sets.agg(F.sum("size")).first()[0] or 0) // part_shingles)
    for n in range(parts):
        part = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(parts)) == n).toArrow()
        index = ContainmentIndex([np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("shingles")], threshold)
        yield spark.sparkContext.broadcast((index, pa.concat_arrays(part.column("item").chunks)))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    threshold: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Find every benchmark item that a document holds.

    Returns ``<doc_column>``, ``<item_column>`` and ``containment``, the share
    of the item's distinct word shingles that the document has, for each pair
    with ``threshold`` or more; each pair of ids once. Case and punctuation
    don't count. Null texts and items of fewer than ``shingle_words`` words
    take no part: so few words are no evidence of a leak. Other columns of
    both tables are ignored. Items go to the tasks in parts of bounded size;
    a larger benchmark means more passes over the documents, not more memory.
    """
    texts = docs.select(F.col(doc_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, item {item_type}, share double"
    search = lambda shared: texts.mapInArrow(
        lambda batches: _matches(batches, *shared.value, shingle_words), schema
    )
    found = [search(x) for x in _indexes(benchmark, item_column, text_column, threshold, shingle_words, part_shingles)]
    nothing = docs.sparkSession.createDataFrame([], schema)
    return (
        reduce(DataFrame.union, found or [nothing])
        .groupBy(F.col("doc").alias(doc_column), F.col("item").alias(item_column))
        .agg(F.max("share").alias("containment"))
    )


def keep_clean(
    docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text",
    threshold: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS, part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark item."""

    def without(rows: DataFrame, shared) -> DataFrame:
        return rows.mapInArrow(
            lambda batches: _without(batches, shared.value[0], text_column, shingle_words), docs.schema
        )

    return reduce(without, _indexes(benchmark, item_column, text_column, threshold, shingle_words, part_shingles), docs)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contaminated(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
