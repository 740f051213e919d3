"""Phrase collocations by Toivonen's sampling method.

A sample proposes the phrases that are frequent. One pass over all texts then
counts the proposed phrases and their negative border exactly: every phrase
that wasn't proposed although its two parts, without the last and without the
first word, were. If a phrase of the border turns out to be frequent, longer
phrases around it may be too. An expansion pass then counts what the larger set
allows, and what would be allowed if all that it newly counts were frequent, so
that the set is closed after it.

Phrases are 64-bit keys up to here, and the set of frequent ones is a filter of
fixed size, so it doesn't matter how many there are. A last pass counts the
phrases that are left by their text, so no two phrases are ever taken for one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.key_filter import FILTER_BITS, KeyFilter
from jewelcase.llm.word_spans import LOWER, spread, word_hashes, word_spans
from jewelcase.session import new_work_dir

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
#: One text in so many is in the sample, which proposes phrases seen there at least so often.
SAMPLED = 16
LEAST_IN_SAMPLE = 3
SLICE_BYTES = 4 << 20
#: A task adds up the counts of so many phrases before it passes them on.
HELD_PHRASES = 1 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_INSIDE = np.array([b not in b" \t" + _BREAKS for b in range(256)])
_IS_BREAK = np.array([b in _BREAKS for b in range(256)])
_LENGTH = np.uint64(7)
_TEXTS = "lang string, text string"


class Phrases:
    """The words of some texts, and keys of all phrases that start at each of them."""

    def __init__(self, part: pa.RecordBatch):
        raw, offsets = W.text_bytes(part.column("text"))
        self.raw = LOWER[raw]
        self.starts, self.ends = word_spans(self.raw, offsets, _INSIDE)
        self.first = np.searchsorted(self.starts, offsets)
        langs = part.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(self.first))
        breaks = np.flatnonzero(_IS_BREAK[self.raw])
        self.piece = np.searchsorted(breaks, self.starts) + W.rows_of(self.first)

    def keys(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: the key of the phrase at each word, and whether it is one.

        The last three bits of a key are the phrase's length.
        """
        seed = word_hashes(*_joined(self.langs.to_pylist()))[self.lang] if self.lang.size else np.empty(0, np.uint64)
        words = word_hashes(self.raw, self.starts, self.ends)
        total = words + W.mix(seed)
        for size in range(1, longest + 1):
            if size > 1:
                total = W.mix(total[:-1]) + words[size - 1 :]
            yield (W.mix(total) & ~_LENGTH) | np.uint64(size), self.piece[: total.size] == self.piece[size - 1 :]

    def texts(self, at: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases of so many words at these words, joined by single spaces."""
        word = spread(at, size)
        length = self.ends[word] - self.starts[word] + 1
        place = spread(self.starts[word], length)
        last = np.cumsum(length) - 1
        data = self.raw[np.minimum(place, self.raw.size - 1)]
        data[last] = 32
        keep = np.ones(data.size, bool)
        ends = last[np.cumsum(size) - 1]
        keep[ends] = False
        offsets = np.concatenate([[0], ends - np.arange(ends.size)]).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])]
        return pa.Array.from_buffers(pa.large_string(), at.size, buffers).cast(pa.string())


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = [b"=" + x.encode() for x in texts]
    ends = np.cumsum([len(x) for x in data], dtype=np.int64)
    return np.frombuffer(b"".join(data), np.uint8), ends - [len(x) for x in data], ends


def _key_counts(
    batches: Iterable[pa.RecordBatch], longest: int, allowed: KeyFilter | None, counted: KeyFilter | None
) -> Iterator[pa.RecordBatch]:
    """Count the phrases whose parts are both allowed; without a set of allowed ones, all.

    With ``counted``, leave out those whose parts both were allowed when that
    was the set, and allow what is counted now.
    """
    for part in W.text_slices(batches, max_bytes=SLICE_BYTES):
        found, parts, before = [], None, None
        for size, (key, whole) in enumerate(Phrases(part).keys(longest), start=1):
            new = whole
            if size > 1 and allowed is not None:
                new = new & parts[:-1] & parts[1:]
            if counted is not None:
                new = new & ~(before[:-1] & before[1:]) if size > 1 else np.zeros(key.size, bool)
                before = counted.has(key)
            found.append(key[new])
            if allowed is not None:
                parts = allowed.has(key) if counted is None else allowed.has(key) | new
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _text_counts(batches: Iterable[pa.RecordBatch], longest: int, frequent: KeyFilter) -> Iterator[pa.RecordBatch]:
    """Count frequent phrases by their text, and under the empty phrase all words."""
    for part in W.text_slices(batches, max_bytes=SLICE_BYTES):
        phrases = Phrases(part)
        keys, at = [], []
        for key, whole in phrases.keys(longest):
            at.append(np.flatnonzero(whole & frequent.has(key)))
            keys.append(key[at[-1]])
        key, place, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        at = np.concatenate(at)[place]
        total = np.bincount(phrases.lang, minlength=len(phrases.langs))
        langs = np.concatenate([phrases.lang[at], np.arange(total.size)])
        texts = phrases.texts(at, (key & _LENGTH).astype(np.int64)) if at.size else pa.array([], pa.string())
        yield pa.RecordBatch.from_arrays(
            [
                phrases.langs.take(pa.array(langs)),
                pa.concat_arrays([texts, pa.array([""] * total.size, pa.string())]),
                pa.array(np.concatenate([count, total])),
            ],
            ["lang", "phrase", "count"],
        )


def _added_up(counts: Iterable[pa.RecordBatch], held: int = HELD_PHRASES) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal phrases in one task, holding about so many of them."""
    parts: list[pa.Table] = []
    for batch in counts:
        parts.append(pa.Table.from_batches([batch]))
        if sum(x.num_rows for x in parts) > held:
            parts = [_sums(parts)]
            if parts[0].num_rows > held // 2:
                yield from parts.pop().to_batches()
    if parts:
        yield from _sums(parts).to_batches()


def _sums(parts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(parts).group_by(["lang", "phrase"]).aggregate([("count", "sum")])
    return total.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"])


def _frequent_keys(texts: DataFrame, path: str, least: int, longest: int, allowed=None, counted=None) -> DataFrame:
    """Keys of the phrases counted at least so often, as a written table."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((allowed, counted))
    counts = texts.mapInArrow(lambda batches: _key_counts(batches, longest, *shared.value), "key bigint, count bigint")
    counts.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least).select("key").write.parquet(path)
    shared.destroy()
    return spark.read.schema("key bigint").parquet(path)


def frequent_phrases(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = LEAST_COUNT,
    longest: int = LONGEST, sampled: int = SAMPLED, least_in_sample: int = LEAST_IN_SAMPLE, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``, and for each language one row
    with an empty phrase that counts all its words. The sample and the size of
    the filter only decide how much is counted on the way.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    sample = texts.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(sampled)) == 0)
    can_grow = F.col("key").bitwiseAND(7) < longest
    proposed = KeyFilter(filter_bits).with_keys(_frequent_keys(sample, f"{work}/sample", least_in_sample, longest).where(can_grow), "key")
    found = [_frequent_keys(texts, f"{work}/counted", least, longest, proposed)]
    larger = proposed.with_keys(found[0].where(can_grow), "key")
    if not np.array_equal(larger.slots, proposed.slots):
        found.append(_frequent_keys(texts, f"{work}/expanded", least, longest, larger, proposed))
    shared = spark.sparkContext.broadcast(KeyFilter(filter_bits).with_keys(reduce(DataFrame.union, found), "key"))
    counts = texts.mapInArrow(lambda batches: _added_up(_text_counts(batches, longest, shared.value)), "lang string, phrase string, count bigint")
    path = f"{work}/phrases"
    counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("phrase") == "")).write.parquet(path)
    return spark.read.schema("lang string, phrase string, count bigint").parquet(path)


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = LEAST_COUNT,
    longest: int = LONGEST, best: int = BEST, **mining: int,
) -> DataFrame:
    """The ``best`` phrases of each language whose words occur together more often than by chance.

    Words are what stands between spaces and tabs, A to Z in lower case;
    phrases don't reach across ``.,;:!?`` or line ends. Cutting a phrase in two
    parts gives ``score``, 1000 times its count ``a`` over the count expected if
    the parts (``l`` and ``r``) were independent among the ``n`` words of the
    language; the lowest-scoring cut counts, the earliest of equal ones. A phrase
    is left out if a longer frequent one holds it and occurs as often. Ties go
    to higher ``a``, then to the first phrase in byte order. Null languages are
    'und', null texts are empty; repeated rows count each time; other columns
    are ignored. See ``frequent_phrases`` for ``mining``.
    """
    counts = frequent_phrases(docs, lang_column, text_column, least, longest, **mining)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    counts = counts.where("phrase != ''")
    size = F.size(F.split("phrase", " "))
    cuts = (
        counts.select("lang", "phrase", F.col("count").alias("a"), size.alias("size"))
        .where("size > 1")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
    )
    # Decimals of 38 digits hold the products exactly; `div` rounds down.
    exact = lambda name: f"cast({name} as decimal(16, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    # If a longer phrase occurs as often as one inside it, so does one that is longer by a single word.
    held = cuts.where("k = size - 1 and l = a").select("lang", F.col("head").alias("phrase")).union(
        cuts.where("k = 1 and r = a").select("lang", F.col("tail").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .join(held, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrase collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
