"""Exact top-k search by inner product, one term at a time.

Vectors are treated as sparse rows of integer weights. A task turns its block
of candidates into postings: for each term the rows that have it and their
weights. A query scatters each of its terms, weighted, into one dense array of
scores, and a partial selection picks the block's best rows. The best of all
blocks are merged per query. Every candidate is scored, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries are sent to the tasks in parts of about this many components.
PART_COMPONENTS = 4_000_000
BLOCK_ROWS = 8192
#: Inner products that may reach this are worked out exactly, one by one.
SAFE = 2.0**62
LONG = np.iinfo(np.int64)


def quantised(vector: F.Column, scale: int = 256) -> F.Column:
    """floor(scale * x) for each component, as whole doubles; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < F.lit(float("inf"))))
    # From 2^52 on every double is whole, and floor() would soon leave the range of a long.
    whole = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)
    return F.when(finite, F.transform(vector, lambda x: whole(x.cast("double") * scale)))


def _whole(x: np.ndarray) -> np.ndarray:
    return np.clip(x, -SAFE, SAFE).astype(np.int64)


def _postings(length: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every non-zero component, by term."""
    row = np.repeat(np.arange(length.size), length)
    term = np.arange(weight.size) - np.repeat(np.cumsum(length) - length, length)
    some = np.flatnonzero(weight)
    some = some[np.argsort(term[some], kind="stable")]
    return row[some], term[some], _whole(weight[some])


def _exact(a: np.ndarray, b: np.ndarray) -> int:
    """An inner product of any size, cut to the range of a long."""
    return min(max(sum(int(x) * int(y) for x, y in zip(a, b)), LONG.min), LONG.max)


def _best_of_block(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows with other ids than ``own``, each id once, ties to the smaller id."""
    allowed = np.flatnonzero(ids != own)
    while True:
        some = allowed
        if allowed.size > 4 * k:
            cut = np.partition(scores[allowed], allowed.size - 2 * k)[allowed.size - 2 * k]
            some = allowed[scores[allowed] >= cut]
        some = some[np.lexsort((ids[some], -scores[some]))]
        _, first = np.unique(ids[some], return_index=True)
        if first.size >= k or some.size == allowed.size:
            some = some[np.sort(first)[:k]]
            return ids[some], scores[some]
        k *= 4  # repeated ids filled the selection


def _search(batches: Iterable[pa.RecordBatch], queries: tuple, k: int) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = queries
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK_ROWS):
            block = whole.slice(start, BLOCK_ROWS)
            ids = block.column("id").to_numpy(zero_copy_only=False)
            length = block.column("vector").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            components = block.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
            row, term, weight = _postings(length, components)
            begin = np.cumsum(length) - length
            largest = np.zeros(ids.size)
            largest[length > 0] = np.maximum.reduceat(np.abs(components), begin[length > 0]) if components.size else 0
            bounds = np.searchsorted(term, np.arange((int(term[-1]) if term.size else -1) + 2))
            out = []
            for own, vector in zip(query_ids, query_vectors):
                scores = np.zeros(ids.size, np.int64)
                factor = _whole(vector)
                for t in np.flatnonzero(vector[: bounds.size - 1]):
                    held = slice(bounds[t], bounds[t + 1])
                    scores[row[held]] += weight[held] * factor[t]
                for r in np.flatnonzero(largest * np.abs(vector).max(initial=0) * max(1, vector.size) >= SAFE):
                    scores[r] = _exact(components[begin[r] : begin[r] + length[r]], vector)
                best, score = _best_of_block(ids, scores, own, k)
                out.append((np.full(min(k, best.size), own), best[:k], score[:k]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], ["query_id", "vec_id", "score"]
            )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector",
    part_components: int = PART_COMPONENTS,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold vectors of whole numbers, as integers below 2^53 or as
    doubles, with a bigint id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank
    by the smaller id. A row never matches a query of its own id. Rows with a
    null id or vector take no part; missing components count as 0; of rows
    that share an id the best one counts; fewer candidates than ``k`` give
    fewer rows. A score beyond the range of a long counts as the largest or
    smallest long. Queries go to the tasks in parts of bounded size.
    """
    spark = vectors.sparkSession
    named = [F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector")]
    candidates = vectors.select(*named).where("id is not null and vector is not null")
    asked = queries.select(*named).where("id is not null and vector is not null").distinct()
    parts = -(-(asked.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // part_components)

    def matches(n: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)) == n).toArrow()
        ids = part.column("id").to_numpy()
        shared = spark.sparkContext.broadcast((ids, [np.array(x.as_py(), float) for x in part.column("vector")]))
        return candidates.mapInArrow(
            lambda batches: _search(batches, shared.value, k) if len(shared.value[0]) else iter(()),
            "query_id bigint, vec_id bigint, score bigint",
        )

    nothing = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    found = reduce(DataFrame.union, [matches(n) for n in range(parts)] or [nothing])
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select(
        "vec_id", quantised(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
