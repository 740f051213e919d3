"""Drawing documents that resemble a target text, by importance resampling.

Texts are seen as bags of hashed word n-grams: every run of one to three words
falls into one of 10,000 buckets by its CRC-32. A bucket's gain says how much
more frequent it is in the target than in the documents; a document weighs the
sum of its gains. Adding Gumbel noise to the weights and keeping the highest
draws documents without replacement, in proportion to exp(weight / 1000).

A CRC can be continued, so the CRC of a run follows from those of its words.
Those of frequent words and word pairs are computed once and sent to all tasks;
rare words get theirs from their bytes. Both ways give the same values, so the
vocabulary decides about speed only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.sampling import bounded_sample
from jewelcase.llm.word_spans import LOWER, word_hashes, word_spans
from jewelcase.operators.numbering import number_sorted, sorted_checkpoint
from jewelcase.session import new_work_dir

BUCKETS = 10_000
#: Frequent words and pairs whose CRCs are kept, counted in about so many texts.
HEAD_WORDS = 1 << 16
HEAD_PAIRS = 1 << 17
HEAD_TEXTS = 5_000
#: Documents with fewer words can't be drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INSIDE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _zero_tables(length: int) -> np.ndarray:
    """What each byte of a CRC becomes when so many zero bytes follow: four tables of 256."""
    value = np.array([[zlib.crc32(b"\0", b << (8 * n) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)] for n in range(4)], np.uint32)
    table = np.array([[b << (8 * n) for b in range(256)] for n in range(4)], np.uint32)
    for bit in f"{length:b}":
        table = _look_up(table, table)
        if bit == "1":
            table = _look_up(value, table)
    return table


def _look_up(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = tables[0][crc & 255]
    for n in range(1, 4):
        out ^= tables[n][(crc >> np.uint32(8 * n)) & 255]
    return out


class CrcJoiner:
    """CRCs of joined texts from the CRCs of their parts."""

    SHORT = 64

    def __init__(self):
        self._short = np.stack([_zero_tables(n) for n in range(self.SHORT)], axis=1).reshape(4, -1)
        self._long = [_zero_tables(self.SHORT << n) for n in range(26)]
        self._space = np.uint32(zlib.crc32(b" "))

    def _followed(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The part of a text's CRC that stays when ``length`` further bytes follow."""
        row = (length % self.SHORT) * 256
        out = self._short[0][row + (crc & 255)]
        for n in range(1, 4):
            out ^= self._short[n][row + ((crc >> np.uint32(8 * n)) & 255)]
        for n in range(int(length.max(initial=0) // self.SHORT).bit_length()):
            far = np.flatnonzero((length // self.SHORT >> n) & 1)
            out[far] = _look_up(self._long[n], out[far])
        return out

    def join(self, crc: np.ndarray, word_crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The CRC of "text word" from those of the text and of the word, which has ``length`` bytes."""
        return self._followed(_look_up(self._short[:, 256:512], crc) ^ self._space, length) ^ word_crc


class Vocabulary:
    """CRCs of frequent words, and of frequent pairs of such words."""

    def __init__(self, words: list[str], pairs: list[str]):
        data = [w.encode() for w in words]
        ends = np.cumsum([len(x) for x in data], dtype=np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        self.words = W.HashTable(word_hashes(raw, ends - [len(x) for x in data], ends) if data else np.empty(0, np.uint64))
        self.crc = np.array([*map(zlib.crc32, data), 0], np.uint32)
        number = {w: n for n, w in enumerate(words)}
        known = [(number[a], number[b], p) for p in pairs for a, b in [p.split(" ")] if a in number and b in number]
        self.pairs = W.HashTable(_pair_keys(*(np.array([x[n] for x in known], np.int64) for n in (0, 1))))
        self.pair_crc = np.array([*(zlib.crc32(p.encode()) for _, _, p in known), 0], np.uint32)
        self.joiner = CrcJoiner()

    def features(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Buckets of all runs of one, two and three words, and at which word each text begins.

        The n-th array has one entry for each word that starts a run of n words
        in the whole column; runs across the end of a text are among them.
        """
        raw, offsets = W.text_bytes(texts)
        raw = LOWER[raw]
        starts, ends = word_spans(raw, offsets, _INSIDE)
        length = ends - starts
        number = self.words.find(word_hashes(raw, starts, ends))
        crc = self.crc[number]
        data = raw.tobytes()
        rare = np.flatnonzero(number < 0)
        crc[rare] = [zlib.crc32(data[a:b]) for a, b in zip(starts[rare].tolist(), ends[rare].tolist())]
        found = self.pairs.find(_pair_keys(number[:-1], number[1:]))
        found[(number[:-1] < 0) | (number[1:] < 0)] = -1
        pair = self.pair_crc[found]
        rare = np.flatnonzero(found < 0)
        pair[rare] = self.joiner.join(crc[rare], crc[rare + 1], length[rare + 1])
        triple = self.joiner.join(pair[:-1], crc[2:], length[2:])
        return [x % np.uint32(BUCKETS) for x in (crc, pair, triple)], np.searchsorted(starts, offsets)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return W.mix((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64))


def _inside(first: np.ndarray, size: int, runs: int) -> np.ndarray:
    """Which runs of ``size`` words lie in one text."""
    row = W.rows_of(first)
    return row[:runs] == row[size - 1 :]


def _bucket_counts(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for part in W.text_slices(batches):
        buckets, first = vocabulary.features(part.column("text"))
        for size, bucket in enumerate(buckets, start=1):
            total += np.bincount(bucket[_inside(first, size, bucket.size)], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "count"])


def _weights(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        buckets, first = vocabulary.features(part.column("text"))
        gain = np.zeros(int(first[-1]) + 1, np.int64)
        for size, bucket in enumerate(buckets, start=1):
            gain[1 : bucket.size + 1] += np.where(_inside(first, size, bucket.size), gains[bucket], 0)
        total, n = np.cumsum(gain), np.diff(first)
        features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n), pa.array(features), pa.array(total[first[1:]] - total[first[:-1]])],
            ["id", "n_words", "n_features", "weight"],
        )


def frequent_vocabulary(texts: DataFrame, words: int = HEAD_WORDS, pairs: int = HEAD_PAIRS) -> Vocabulary:
    """The most frequent words and word pairs of a column ``text``."""
    found = texts.select(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0)).alias("word"))
    after = F.slice("word", F.lit(2), F.greatest(F.size("word") - 1, F.lit(0)))
    both = F.filter(F.zip_with("word", after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda x: x.isNotNull())

    def most_frequent(items, limit: int) -> list[str]:
        rows = found.select(F.explode(items).alias("item")).groupBy("item").count().orderBy(F.desc("count"), "item")
        return rows.limit(limit).select("item").toArrow().column("item").to_pylist()

    return Vocabulary(most_frequent(F.col("word"), words), most_frequent(both, pairs))


def _texts(rows: DataFrame, text_column: str) -> DataFrame:
    return rows.select(F.col(text_column).cast("string").alias("text"))


def bucket_gains(docs: DataFrame, target: DataFrame, shared, text_column: str = "text") -> np.ndarray:
    """How much more frequent each bucket is in the target than in the documents: 1000 times the log, rounded down."""
    counts = []
    for rows in (docs, target):
        parts = _texts(rows, text_column).mapInArrow(
            lambda batches: _bucket_counts(batches, shared.value), "bucket bigint, count bigint"
        )
        total = [0] * BUCKETS
        for bucket, count in parts.groupBy("bucket").agg(F.sum("count")).collect():
            total[bucket] = count
        counts.append(total)
    (source, wanted), (n, m) = counts, map(sum, counts)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (n + BUCKETS) / ((s + 1) * (m + BUCKETS)))) for s, t in zip(source, wanted)], np.int64
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    Returns a row per row of ``docs``: ``<id_column>``, ``n_features`` (runs of
    one to three words), ``weight``, ``score`` (weight plus noise) and ``rank``,
    from 1 for the highest score; null if not drawn. Of documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down; ties
    go to the smaller id. The noise depends on ``seed`` and id alone, so repeated
    rows share their score, each with a rank of its own, and null ids count as
    the empty string. Words are letters a to z in either case, digits and all
    characters beyond ASCII. A null or empty text has no words and weighs 0.
    With an empty target the weights only tell frequent buckets from rare ones.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(frequent_vocabulary(bounded_sample(rows.select("text"), "text", HEAD_TEXTS)))
    gains = spark.sparkContext.broadcast(bucket_gains(docs, target, shared, text_column))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    path = f"{new_work_dir(spark, 'importance')}/weights"
    rows.mapInArrow(lambda batches: _weights(batches, shared.value, gains.value), schema).write.parquet(path)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = spark.read.schema(schema).parquet(path).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("bigint")
    )
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    drawn = weighed.where(enough).count() * percent // 100
    ranked = number_sorted(sorted_checkpoint(weighed.where(enough), [F.desc("score"), F.asc("id")]), "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = weighed.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a twentieth of the documents so that they resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
