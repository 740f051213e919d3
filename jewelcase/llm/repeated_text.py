"""Cutting out passages that occur elsewhere in a corpus, byte for byte.

Every string of 400 bytes that starts at two places is removed at all of them.
Comparing all strings at once is out of the question, so texts are looked at
from posts: of any 64 places in a row, the one whose next bytes hash lowest is a
post. Each string has a post in its first 64 places, and equal strings have it
at the same one. So equal strings meet among posts with equal cores, the bytes
that all 64 strings around a post share.

1. Cores are counted; posts whose core occurs once are dropped.
2. Posts with equal cores are told apart by what surrounds the core, at most 63
   bytes on each side. Equal surroundings, as inside copies, are one case.
3. Cores with different surroundings get a suffix array of them. In it, equal
   strings are neighbours. In groups too large for one task, the strings are taken
   in parts: first 32 that start in a row, then 8, then single ones. Cases that look
   the same around a part become one, and only those that share all bytes that the
   strings of a part have in common are compared with each other.
4. The repeated strings of each text are merged into spans and cut out. Texts without
   any stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.key_filter import FILTER_BITS, KeyFilter
from jewelcase.llm.suffix_order import suffix_array
from jewelcase.session import new_work_dir

REPEATED_BYTES = 400
#: Strings around a post; a set of them is one 64-bit integer.
AROUND = 64
#: Groups of more different surroundings are not compared in one task.
GROUP = 1024
#: How many strings in a row are compared at a time where a group has more.
PARTS = (32, 8, 1)
#: Bytes of text that are searched for posts at a time.
BLOCK = 1 << 17

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUE = W.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB))
_ROWS = "row bigint, text binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CASE = "core bigint, surroundings bigint, last int, first int, before binary, after binary"


class PostFinder:
    """Finds the posts of texts, with a hash of each one's core."""

    def __init__(self, length: int):
        self.length, self.core = length, length - AROUND + 1
        size = BLOCK + length + AROUND + 8
        self._power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
        self._back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _INVERSE)]))

    def find(self, raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Posts of one text in ascending order, hashes of their cores, and of these with what surrounds them."""
        strings = raw.size - self.length + 1
        last = -1
        for start in range(0, strings, BLOCK):
            count = min(BLOCK, strings - start)
            from_byte = max(0, start - AROUND + 1)
            part = raw[from_byte : start + count + self.length + AROUND]
            lowest = self._hashes(part[start - from_byte :])[: count + AROUND - 1]
            lowest = (lowest << np.uint64(32)) | np.arange(lowest.size, dtype=np.uint64)
            step = 1
            while step < AROUND:
                lowest = np.minimum(lowest[:-step], lowest[step:])
                step *= 2
            post = (lowest[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64) + start
            post = post[np.concatenate([[post[0] > last], post[1:] != post[:-1]])]
            if post.size == 0:
                continue
            last = int(post[-1])
            total = np.zeros(part.size + 1, np.uint64)
            np.cumsum(_VALUE[part] * self._power[: part.size], out=total[1:])
            at = post - from_byte
            hashes = lambda a, b: W.mix((total[b] - total[a]) * self._back[a])
            left, right = np.maximum(at - AROUND + 1, 0), np.minimum(at + self.length, part.size)
            yield post, hashes(at, at + self.core), W.mix(hashes(left, right) + ((at - left) << 32 | right - left).astype(np.uint64))

    @staticmethod
    def _hashes(part: np.ndarray) -> np.ndarray:
        """32-bit hashes of the next eight bytes at each place."""
        value = part.astype(np.uint64)
        for step in (1, 2, 4):
            value = value[:-step] | value[step:] << np.uint64(8 * step)
        return value * _BASE >> np.uint64(32)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            yield row, np.frombuffer(text.as_buffer(), np.uint8)


def _cores(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    finder = PostFinder(length)
    for batch in batches:
        found = [x[1:] for _, raw in _texts([batch]) if raw.size >= length for x in finder.find(raw)]
        columns = zip(*found) if found else ([np.empty(0, np.uint64)],) * 2
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in columns], ["core", "surroundings"])


def _posts(batches: Iterable[pa.RecordBatch], length: int, repeated: KeyFilter, several: KeyFilter) -> Iterator[pa.RecordBatch]:
    """Posts with repeated cores, and where a core has several surroundings, also the bytes of these."""
    finder = PostFinder(length)
    for row, raw in _texts(batches):
        if raw.size < length:
            continue
        data = raw.tobytes()
        for post, core, around in finder.find(raw):
            keep = repeated.has(core)
            at, core, around = post[keep], core[keep], around[keep]
            if at.size == 0:
                continue
            compare = several.has(core).tolist()
            places = at.tolist()
            after = np.minimum(raw.size - at - finder.core, AROUND - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(core.view(np.int64)),
                    pa.array(around.view(np.int64)),
                    pa.array((AROUND - 1 - after).astype(np.int32)),
                    pa.array(np.minimum(at, AROUND - 1).astype(np.int32)),
                    pa.array([data[max(0, p - AROUND + 1) : p] if c else None for p, c in zip(places, compare)], pa.binary()),
                    pa.array([data[p + finder.core : p + length] if c else None for p, c in zip(places, compare)], pa.binary()),
                    pa.array(np.full(at.size, row)),
                    pa.array(at),
                ],
                ["core", "surroundings", "last", "first", "before", "after", "row", "place"],
            )


def repeated_strings(surroundings: list[tuple[bytes, bytes]]) -> list[int]:
    """Which strings around a shared core also occur around another one.

    Each case is what stands before and after the core. Bit n of its result
    stands for the string that starts n bytes before the core.
    """
    # The core is one symbol, and so is the end of each case; a string is AROUND symbols.
    symbols, owner = [], []
    for before, after in surroundings:
        symbols += before
        owner.append(len(symbols))
        symbols += (257, *after, 256)
    found = [0] * len(surroundings)
    text = "".join(map(chr, symbols))
    case = [-1] * len(symbols)
    for n, (core, (before, after)) in enumerate(zip(owner, surroundings)):
        first = max(0, AROUND - 1 - len(after))
        case[core - len(before) : core + 1 - first] = [n] * (len(before) + 1 - first)
    last, last_string = -1, None
    for i in suffix_array(symbols):
        n = case[i]
        if n < 0:
            continue
        string = text[i : i + AROUND]
        if string == last_string:
            found[n] |= 1 << (owner[n] - i)
            found[case[last]] |= 1 << (owner[case[last]] - last)
        last, last_string = i, string
    return found


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the cases of each core."""
    for batch in batches:
        cores, arounds, strings = [], [], []
        for core, cases in zip(batch.column("core").to_pylist(), batch.column("cases").to_pylist()):
            found = repeated_strings([(x["before"], x["after"]) for x in cases])
            cores += [core] * len(cases)
            arounds += [x["surroundings"] for x in cases]
            strings += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(cores, pa.int64()), pa.array(arounds, pa.int64()), pa.array(np.array(strings, np.uint64).view(np.int64))],
            ["core", "surroundings", "strings"],
        )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])[: starts.size])
    return starts[new], ends[np.append(new[1:], starts.size)[: new.size] - 1]


def _whole_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans around the posts of each text, merged."""
    for batch in batches:
        removed = []
        for spans in batch.column("spans"):
            starts, ends = _merged(*(spans.values.field(n).to_numpy() for n in (0, 1)))
            removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(removed, _SPANS)], ["row", "removed"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], [spans or [] for spans in batch.column("removed").to_pylist()]
        for text, spans in zip(batch.column("text"), removed):
            data = text.as_buffer()
            starts, ends = [x["start"] for x in spans], [x["end"] for x in spans]
            kept.append(b"".join(memoryview(data)[a:b] for a, b in zip([0, *ends], [*starts, data.size])))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, _SPANS)], ["id", "kept", "removed"])


def _by_suffix_arrays(cases: DataFrame, key: list[str], group: int) -> tuple[DataFrame, DataFrame]:
    """Repeated strings in groups that fit in a task, and the cases of all larger groups."""
    sized = cases.join(cases.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1"), key)
    found = (
        sized.where(F.col("size") <= group)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("surroundings", "before", "after")).alias("cases"))
        .select("core", "cases")
        .mapInArrow(_compared, "core bigint, surroundings bigint, strings bigint")
        .where("strings != 0")
    )
    return found, sized.where(F.col("size") > group).drop("size")


def _parts(cases: DataFrame, width: int) -> DataFrame:
    """Each case once for every ``width`` strings in a row, with the bytes that these strings have.

    The first of them starts ``low`` bytes before the core. ``before_all`` and ``after_all``
    are the bytes that any such string has.
    """
    last, first = f"({AROUND - 1} - length(after))", "length(before)"
    ending = lambda n: f"substring(before, length(before) - {n} + 1, {n})"
    lows = F.expr(f"sequence(cast({last} div {width} * {width} as int), cast({first} div {width} * {width} as int), {width})")
    return cases.withColumn("low", F.explode(lows)).select(
        "core", "surroundings", "low",
        F.expr(ending("low")).alias("before_all"),
        F.expr(f"substring(after, 1, {AROUND - width} - low)").alias("after_all"),
        F.expr(ending(f"least({first}, low + {width - 1})")).alias("before"),
        F.expr(f"substring(after, 1, {AROUND - 1} - greatest({last}, low))").alias("after"),
    )


def _compared_in_parts(cases: DataFrame, width: int, group: int) -> tuple[DataFrame, DataFrame]:
    """Repeated strings among ``width`` in a row, and the cases of groups that are still too large."""
    parts = _parts(cases, width)
    same = ["core", "low", "before_all", "after_all", "before", "after"]
    forms = parts.groupBy(*same).agg(F.min("surroundings").alias("surroundings"), F.count("*").alias("count"))
    # Of cases that look the same here, every string is repeated. The first and the last one stand for all.
    ends = F.expr(f"shiftleft(1L, length(before)) | shiftleft(1L, {AROUND - 1} - length(after))")
    alike = parts.join(forms.where("count > 1").select(*same), same).select("core", "surroundings", ends.alias("strings"))
    found, large = _by_suffix_arrays(forms.drop("count"), same[:4], group)
    return alike.union(found), large.select("core", "surroundings", "before", "after")


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = REPEATED_BYTES,
    group: int = GROUP, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns a row per row of ``docs``: ``<id_column>``, ``kept`` (the remaining
    UTF-8 bytes; a cut can go through a character) and ``removed`` (the spans cut
    out, as ``start`` and ``end`` in bytes). Strings are compared as they are in
    the input, across all rows and within each text, overlaps included, but not
    across texts; all occurrences go, the first too. So repeated rows of
    ``length`` bytes or more lose their whole text. A null text counts as empty
    and stays empty; null and repeated ids are kept; other columns are ignored.
    ``length`` must be 72 or more. ``group`` and ``filter_bits`` bound memory and don't
    change the result.
    """
    if length < AROUND + 8:
        raise ValueError(f"length must be at least {AROUND + 8}")
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeated-text")
    id_type = docs.schema[id_column].dataType.simpleString()
    # Written once, so that a row keeps its number when a task runs again.
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
    ).write.parquet(f"{work}/texts")
    texts = spark.read.schema(f"row bigint, id {id_type}, text binary").parquet(f"{work}/texts")
    rows = texts.select("row", "text")

    cores = (
        rows.mapInArrow(lambda batches: _cores(batches, length), "core bigint, surroundings bigint")
        .groupBy("core")
        .agg(F.count("*").alias("count"), F.min("surroundings").alias("low"), F.max("surroundings").alias("high"))
        .where("count > 1")
        .select("core", (F.col("low") != F.col("high")).alias("several"))
    )
    cores.write.parquet(f"{work}/cores")
    cores = spark.read.schema("core bigint, several boolean").parquet(f"{work}/cores")
    filters = [KeyFilter(filter_bits).with_keys(x, "core") for x in (cores, cores.where("several"))]
    shared = spark.sparkContext.broadcast(filters)
    columns = f"{_CASE}, row bigint, place bigint"
    rows.mapInArrow(lambda batches: _posts(batches, length, *shared.value), columns).write.parquet(f"{work}/posts")
    posts = spark.read.schema(columns).parquet(f"{work}/posts")

    key = ["core", "surroundings"]
    posts.groupBy(*key, "last", "first", "before", "after").count().write.parquet(f"{work}/cases")
    cases = spark.read.schema(f"{_CASE}, count bigint").parquet(f"{work}/cases")
    # The bytes of few posts more than necessary are there, as a filter lets some others pass.
    compared = cases.where(F.col("before").isNotNull()).drop("count")
    strings, large = _by_suffix_arrays(compared, ["core"], group)
    for width in PARTS:
        large = large.checkpoint()
        if large.isEmpty():
            break
        found, large = _compared_in_parts(large, width, group)
        strings = strings.union(found)
    bits = strings.select(*key, F.bin("strings").alias("bits"))
    # Of surroundings that occur twice, every string does.
    spans = (
        bits.select(*key, (F.length("bits") - 1).alias("first"), (F.instr(F.reverse("bits"), "1") - 1).alias("last"))
        .union(cases.where("count > 1").select(*key, "first", "last"))
        .groupBy(*key)
        .agg(F.max("first").alias("first"), F.min("last").alias("last"))
    )
    # Read from a table, the posts of a frequent case can be dealt to several tasks.
    spans.write.parquet(f"{work}/spans")
    spans = spark.read.schema(spans.schema).parquet(f"{work}/spans")
    # All strings around a post overlap, so the first and the last one make its span.
    span = F.struct((F.col("place") - F.col("first")).alias("start"), (F.col("place") - F.col("last") + length).alias("end"))
    spans = posts.select(*key, "row", "place").join(spans, key).groupBy("row").agg(F.collect_list(span).alias("spans"))
    removed_type = "removed array<struct<start:bigint,end:bigint>>"
    spans.mapInArrow(_whole_spans, f"row bigint, {removed_type}").write.parquet(f"{work}/removed")
    removed = spark.read.schema(f"row bigint, {removed_type}").parquet(f"{work}/removed")
    # Only texts that can have spans are shuffled to them; the filter lets few others pass.
    changed = spark.sparkContext.broadcast(KeyFilter(filter_bits).with_keys(removed.select(F.xxhash64("row").alias("key")), "key"))

    @F.pandas_udf("boolean")
    def can_change(keys: pd.Series) -> pd.Series:
        return pd.Series(changed.value.has(keys.to_numpy().view(np.uint64)))

    marked = texts.withColumn("changed", can_change(F.xxhash64("row")))
    joined = marked.where("changed").join(removed, "row", "left").select("id", "text", "removed")
    cut = joined.mapInArrow(_cut, f"id {id_type}, kept binary, {removed_type}")
    whole = marked.where("not changed").select("id", "text", F.array().cast(removed.schema["removed"].dataType))
    return cut.union(whole).withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere: sizes, spans and a digest."""
    found = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
