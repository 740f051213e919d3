"""Language identification with string kernels.

Two texts are alike by how many letter n-grams of one to three letters they
share, each counted once however often it occurs (a blended-spectrum presence
kernel). A kernel ridge regression with one output per language learns from a
bounded sample; the Nyström method expresses it by a few landmark texts, so a
text is scored by two matrix products, for a whole batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.sampling import bounded_sample, fold

UNKNOWN = "und"
#: The regression is fitted on about this many texts.
TRAINING_TEXTS = 1500
#: Landmark texts per language.
LANDMARKS = 24
RIDGE = 1e-3
BITS = 18
BLOCK_TEXTS = 128

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, the text each is in, and whether texts have a letter."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    raw, offsets = W.text_bytes(texts)
    code = _letters()[np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")]
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(length.size), length)
    lettered = np.bincount(row[code != 32], minlength=length.size) > 0
    gram, grams, rows = code * _FACTORS[0], [], []
    for n in range(3):
        if n:
            gram = gram[:-1] * np.uint32(0x27D4EB2F) + code[n:] * _FACTORS[n]
        inside = row[n:] == row[: row.size - n]
        grams.append((gram >> np.uint32(32 - BITS))[inside])
        rows.append(row[n:][inside])
    return np.concatenate(grams), np.concatenate(rows), lettered


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks and regression weights; ``column`` gives each known n-gram's place."""

    languages: list[str]
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Similarity of each text to each landmark, from 0 to 1."""
        width = self.landmarks.shape[0]
        present = np.zeros((rows, width + 1), np.float32)
        present.reshape(-1)[row * (width + 1) + self.column[grams]] = 1
        present = present[:, :width]
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks) / size

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text, and how clear that is."""
        names, scores = [], []
        for start in range(0, len(texts), BLOCK_TEXTS):
            grams, row, lettered = _grams(texts.slice(start, BLOCK_TEXTS))
            margins = self.kernel(grams, row, lettered.size) @ self.weights
            best = margins.argmax(axis=1) if self.languages else np.zeros(lettered.size, int)
            known = lettered & bool(self.languages)
            names.append(np.where(known, np.array([*self.languages, UNKNOWN], object)[best], UNKNOWN))
            top = margins.max(axis=1) if self.languages else np.zeros(lettered.size)
            scores.append(np.where(known, np.clip((1 + top) / 2, 0, 1), 0.0))
        return np.concatenate(names), np.concatenate(scores).astype(float)


def _gram_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        grams, row, _ = _grams(part.column("text"))
        key = np.unique((row.astype(np.int64) << BITS) | grams)
        ends = np.searchsorted(key, np.arange(1, part.num_rows) << BITS)
        sets = [x.astype(np.int32).tobytes() for x in np.split(key & ((1 << BITS) - 1), ends)]
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(sets, pa.binary())], ["lang", "grams"])


def fit(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    texts: int = TRAINING_TEXTS, landmarks: int = LANDMARKS,
) -> LanguageModel:
    """Fit a model on about ``texts`` of the labelled rows.

    Rows with a null text or language are left out. Without any row the model
    knows no language.
    """
    known = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).alias("lang")
    ).where("text is not null and lang is not null")
    rows = bounded_sample(known, "id", texts).select("text", "lang").mapInArrow(_gram_sets, "lang string, grams binary").toArrow()
    lang = np.array(rows.column("lang").to_pylist(), object)
    sets = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("grams")]
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    languages = sorted(set(lang))
    column = np.full(1 << BITS, -1, np.int32)
    chosen = []
    for name in languages:
        own = [i for i in order if lang[i] == name and sets[i].size]
        chosen += own[:: max(1, len(own) // landmarks)][:landmarks]
    # N-grams of a single landmark say nothing about a language.
    counts = np.bincount(np.concatenate([sets[i] for i in chosen] or [np.empty(0, np.int32)]), minlength=1 << BITS)
    features = np.flatnonzero(counts > (1 if len(chosen) > 1 else 0))
    column[:] = features.size
    column[features] = np.arange(features.size)
    marks = np.zeros((features.size + 1, len(chosen)), np.float32)
    for n, i in enumerate(chosen):
        marks[column[sets[i]], n] = 1
    marks = marks[:-1]
    marks /= np.sqrt(np.maximum(marks.sum(axis=0), 1))
    model = LanguageModel(languages, column, marks, np.zeros((len(chosen), len(languages)), np.float32))
    if not chosen:
        return model
    kernel = np.concatenate(
        [model.kernel(sets[i], np.zeros(sets[i].size, np.int64), 1) for i in range(len(sets))]
    ).astype(float)
    target = np.where(lang[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    among = (marks.T @ marks).astype(float)
    left = kernel.T @ kernel + RIDGE * len(sets) * among + 1e-6 * np.eye(len(chosen))
    weights = np.linalg.solve(left, kernel.T @ target)
    return LanguageModel(languages, column, marks, weights.astype(np.float32))


def _predicted(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        names, scores = model.predict(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"]
        )


def _recognised(batches: Iterable[pa.RecordBatch], model: LanguageModel, text_column: str) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches, text_column):
        texts = part.column(text_column)
        if model.languages:
            kept = model.predict(texts)[0] != UNKNOWN
        else:
            kept = np.concatenate([_grams(texts.slice(i, BLOCK_TEXTS))[2] for i in range(0, len(texts), BLOCK_TEXTS)])
        yield part.filter(pa.array(kept))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text.

    Returns one row per input row: ``<id_column>``, ``lang_pred`` and
    ``score`` (0 to 1). Texts that are null or have no letter get ``und`` and
    0. Repeated rows and null ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(lambda batches: _predicted(batches, shared.value), schema).withColumnRenamed("id", id_column)


def keep_recognised(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text is in some language.

    A model that knows no language can't tell which; then every text with a
    letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _recognised(batches, shared.value, text_column), docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
