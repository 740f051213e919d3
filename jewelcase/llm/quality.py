"""Text quality by logistic regression on hashed word n-grams.

Words and marks, and pairs of neighbours, are hashed into a fixed number of
weights. The weights are learned online, one text at a time, with the
follow-the-regularised-leader rule, which keeps uninformative ones at exactly
zero. A text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.sampling import bounded_sample, fold

BITS = 18
#: The weights are fitted on about this many labelled texts.
TRAINING_TEXTS = 4000
PASSES = 4
RATE, SMOOTHING, SPARSITY, DECAY = 0.5, 1.0, 0.02, 0.01

_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, and the text each is in."""
    tokens, first = W.split_words(texts, W.WORDS_AND_MARKS)
    row = W.rows_of(first)
    left, right = tokens[:-1], tokens[1:]
    # A word that follows itself is one feature, whatever the word.
    pair = np.where(left == right, _REPEAT, W.mix(left * np.uint64(3) + right))
    inside = row[1:] == row[:-1]
    slots = np.concatenate([tokens, pair[inside]]) >> np.uint64(64 - BITS)
    return slots.astype(np.int64), np.concatenate([row, row[1:][inside]])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is good; a text without words gets that of the bias."""
        slot, row = _features(texts)
        total = np.bincount(row, self.weights[slot], minlength=len(texts))
        count = np.bincount(row, minlength=len(texts))
        return 1 / (1 + np.exp(-(self.bias + total / np.sqrt(np.maximum(count, 1)))))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = PASSES) -> QualityModel:
    """Learn from (weight numbers, values) of each text, in the order given."""
    size = (1 << BITS) + 1
    gradients, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    for _ in range(passes):
        for (slot, value), label in zip(texts, labels):
            z, n = gradients[slot], squares[slot]
            w = np.where(
                np.abs(z) <= SPARSITY, 0.0, -(z - np.sign(z) * SPARSITY) / ((SMOOTHING + np.sqrt(n)) / RATE + DECAY)
            )
            weights[slot] = w
            g = (1 / (1 + np.exp(-w @ value)) - label) * value
            gradients[slot] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * w
            squares[slot] += g * g
    z = gradients
    weights = np.where(np.abs(z) <= SPARSITY, 0.0, -(z - np.sign(z) * SPARSITY) / ((SMOOTHING + np.sqrt(squares)) / RATE + DECAY))
    return QualityModel(weights[:-1], float(weights[-1]))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        slot, row = _features(part.column("text"))
        key, count = np.unique((row << BITS) | slot, return_counts=True)
        ends = np.searchsorted(key, np.arange(1, part.num_rows) << BITS)
        pack = lambda x: pa.array([y.astype(np.int32).tobytes() for y in np.split(x, ends)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pack(key & ((1 << BITS) - 1)), pack(count)], ["label", "slots", "counts"]
        )


def fit(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    texts: int = TRAINING_TEXTS,
) -> QualityModel:
    """Fit a model on about ``texts`` of the rows, labelled 1 (good) or 0.

    Null texts count as empty; rows with a null label are left out. Without
    any row every score is one half.
    """
    known = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("label")
    ).where("label is not null")
    rows = (
        bounded_sample(known, "id", texts)
        .select("id", "text", "label")
        .orderBy(F.xxhash64("id"), "id")
        .select("text", "label")
        .mapInArrow(_counted, "label int, slots binary, counts binary")
        .toArrow()
    )
    examples = []
    for slots, counts in zip(rows.column("slots"), rows.column("counts")):
        slot, count = np.frombuffer(slots.as_buffer(), np.int32), np.frombuffer(counts.as_buffer(), np.int32)
        examples.append((np.append(slot, 1 << BITS), np.append(count / np.sqrt(max(1, count.sum())), 1.0)))
    return train(examples, rows.column("label").to_numpy())


def _scored(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.score(part.column("text")))], ["id", "score"])


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance, from 0 to 1, that each text is of good quality.

    Returns one row per input row: ``<id_column>`` and ``score``. Null texts
    count as empty; repeated rows and null ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    return texts.mapInArrow(lambda batches: _scored(batches, shared.value), schema).withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is never learned from."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 3) == 1
    return score(docs, fit(docs.join(labels.where(~held_out), "doc_id"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
