"""Class-based n-gram language model.

Words are assigned to classes by exchange clustering: each word moves to the
class that makes the texts most likely. The most frequent words move one at a
time. Then, in sweeps over all texts, every word moves to the class that suits
the classes of the words beside it. A token has the chance that its class
follows the class of the token before it, times the chance of the word within
its class. Unseen words share a chance estimated from words seen once.

All counts cover every training text, and every training word gets a class.
What is held in one place is bounded by the parameters below, not by the
texts: counts and classes of very common words are sent to all tasks, those of
the many rare words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W
from jewelcase.llm.sampling import fold
from jewelcase.session import new_work_dir

#: At most this many words have their counts and classes sent to all tasks; the others are joined.
COMMON_WORDS = 1 << 18
#: Words that are clustered one at a time, before all others.
CORE_WORDS = 512
CLASSES = 32
CORE_SWEEPS = 12
#: Sweeps over all texts in which common words change their class.
SWEEPS = 2
#: Added to each count of a word, and weight of the class frequencies among the transitions.
WORD_PRIOR, CLASS_PRIOR = 0.1, 20.0
#: Numbers beside the classes: the border between texts, and (only before a token) unseen words.
BORDER, UNSEEN = CLASSES, CLASSES + 1
WIDTH = CLASSES + 1

END = int(W.mix(np.array([0x656E64], np.uint64)).view(np.int64)[0])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return W.split_words(pc.ascii_lower(pc.fill_null(texts, "")), W.SPACED_WORDS)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = 0
    for part in W.text_slices(batches, max_bytes=2 * W.SLICE_BYTES):
        words, count = np.unique(_tokens(part.column("text"))[0], return_counts=True)
        texts += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(count)], ["word", "count"])
    if texts:
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([texts])], ["word", "count"])


def _tally(texts: DataFrame, cells: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Count the cells, numbers below ``size``, that a function gives for all texts."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in W.text_slices(batches):
            total += np.bincount(cells(part.column("text")), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "count"])

    sums = texts.mapInArrow(counted, "cell bigint, count bigint").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size)
    total[sums.column("cell").to_numpy()] = sums.column("count").to_numpy()
    return total


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _gains(pairs: np.ndarray, before: np.ndarray, after: np.ndarray, own: np.ndarray) -> np.ndarray:
    """By how much the log-likelihood grows if a word joins each class.

    ``pairs`` counts class pairs without the word; ``before`` and ``after``
    count, for each word, the classes next to it, ``own`` the word itself.
    """
    k = np.arange(pairs.shape[0])
    rows = _xlogx(pairs[None] + after[:, None, :]) - _xlogx(pairs)[None]
    columns = _xlogx(pairs.T[None] + before[:, None, :]) - _xlogx(pairs.T)[None]
    rows[:, k, k] = columns[:, k, k] = 0
    diagonal = np.diag(pairs)
    gain = rows.sum(axis=2) + columns.sum(axis=2) + _xlogx(diagonal + before + after + own[:, None]) - _xlogx(diagonal)
    for sums, more in ((pairs.sum(axis=1), after), (pairs.sum(axis=0), before)):
        gain -= _xlogx(sums + (more.sum(axis=1) + own)[:, None]) - _xlogx(sums)
    return gain


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = CORE_SWEEPS) -> np.ndarray:
    """Assign words to classes from the counts of neighbouring words.

    Words start in classes by turns. Each in turn leaves its class and joins
    the one with the highest likelihood, until a sweep moves none.
    """
    n = pairs.shape[0]
    member = np.arange(n) % classes
    one = np.eye(classes)
    table = one[member].T @ pairs @ one[member]
    for _ in range(sweeps):
        moved = False
        for w in range(n):
            others = one[member]
            others[w] = 0
            own, after, before = pairs[w, w], pairs[w] @ others, pairs[:, w] @ others
            old = member[w]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            new = int(_gains(table, before[None], after[None], np.array([own]))[0].argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[w] = new
            moved |= new != old
        if not moved:
            break
    return member


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words by number, and the class of each (-1: none yet)."""

    hashes: np.ndarray
    counts: np.ndarray
    table: W.HashTable
    member: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, the text each is in, its number among the common words, its class and the classes beside it.

        Each text has an end as its last token, of class BORDER; -1 stands for
        no number or class.
        """
        words, first = _tokens(texts)
        tokens = np.insert(words, first[1:], np.int64(END).view(np.uint64))
        row = np.repeat(np.arange(first.size - 1), np.diff(first) + 1)
        number = self.table.find(tokens).astype(np.int64)
        own = np.append(self.member, -1)[number]
        own[first[1:] + np.arange(first.size - 1)] = BORDER
        return tokens, row, number, own, np.append(BORDER, own)[:-1], np.append(own, BORDER)[1:]


def _common_words(vocabulary: DataFrame) -> tuple[CommonWords, int]:
    """The common words, most frequent first, and the lowest count among them."""
    level = F.floor(F.log2("count") * 16)
    levels = vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("count").alias("least")).collect()
    cut, held = None, 0
    for _, words, least in sorted(levels, reverse=True):
        held += words
        if held > COMMON_WORDS:
            break
        cut = least
    cut = cut or 1 << 62
    found = vocabulary.where((F.col("count") >= cut) & (F.col("word") != END)).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    hashes = found.column("word").to_numpy().astype(np.int64).view(np.uint64)
    counts = found.column("count").to_numpy().astype(float)
    return CommonWords(hashes, counts, W.HashTable(hashes), np.full(hashes.size, -1)), cut


def _core_classes(texts: DataFrame, table: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the most frequent words, and how often one class follows another among them."""

    def neighbours(column: pa.Array) -> np.ndarray:
        words, first = _tokens(column)
        number, row = table.value.find(words).astype(np.int64), W.rows_of(first)
        core = (number >= 0) & (number < CORE_WORDS)
        number, row = number[core], row[core]
        return (number[:-1] * CORE_WORDS + number[1:])[row[1:] == row[:-1]]

    pairs = _tally(texts, neighbours, CORE_WORDS**2).reshape(CORE_WORDS, CORE_WORDS)
    core = exchange_classes(pairs, CLASSES)
    follow = np.zeros((WIDTH, WIDTH))
    np.add.at(follow, (core[:, None], core[None]), pairs)
    return core, follow


_CELLS = "word bigint, cell int, count bigint"


def _cells(word: np.ndarray, cell: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(word.view(np.int64)), pa.array(cell.astype(np.int32)), pa.array(count.astype(np.int64))], ["word", "cell", "count"]
    )


def _beside_common(batches: Iterable[pa.RecordBatch], common: CommonWords) -> Iterator[pa.RecordBatch]:
    """How often each class stands before (cells from 0) and after (from WIDTH) each common word."""
    total = np.zeros(common.hashes.size * 2 * WIDTH, np.int32)
    for part in W.text_slices(batches):
        _, _, number, _, before, after = common.read(part.column("text"))
        for first, beside in ((0, before), (WIDTH, after)):
            some = (number >= 0) & (beside >= 0)
            np.add.at(total, number[some] * 2 * WIDTH + first + beside[some], 1)
    some = np.flatnonzero(total)
    for start in range(0, some.size, 1 << 18):
        at = some[start : start + (1 << 18)]
        yield _cells(common.hashes[at // (2 * WIDTH)], at % (2 * WIDTH), total[at])


def _beside_rare(batches: Iterable[pa.RecordBatch], common: CommonWords) -> Iterator[pa.RecordBatch]:
    """The same for each rare word; and, without a word, how often classes of common words follow each other."""
    follow = np.zeros(WIDTH * WIDTH, np.int64)
    for part in W.text_slices(batches):
        tokens, _, _, own, before, after = common.read(part.column("text"))
        both = (own >= 0) & (before >= 0)
        follow += np.bincount(before[both] * WIDTH + own[both], minlength=follow.size)
        rare = own < 0
        words, nth = np.unique(tokens[rare], return_inverse=True)
        places = [nth[b >= 0] * 2 * WIDTH + first + b[b >= 0] for first, b in ((0, before[rare]), (WIDTH, after[rare]))]
        at, count = np.unique(np.concatenate(places), return_counts=True)
        yield _cells(words[at // (2 * WIDTH)], at % (2 * WIDTH), count)
    cell = np.flatnonzero(follow)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(cell.size, pa.int64()), pa.array(cell.astype(np.int32)), pa.array(follow[cell])], ["word", "cell", "count"]
    )


def _chances(follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed chances of each class, overall and after each class."""
    overall = (follow.sum(axis=0) + 1) / (follow.sum() + follow.shape[1])
    return overall, (follow + CLASS_PRIOR * overall) / (follow.sum(axis=1, keepdims=True) + CLASS_PRIOR)


def _best_classes(beside: DataFrame, follow: np.ndarray, path: str) -> DataFrame:
    """Move each word to the class that makes its neighbours' classes most likely; written to ``path``."""
    overall, chance = _chances(follow)
    weight = np.concatenate([np.log(chance / overall)[:, :CLASSES], np.log(chance[:CLASSES]).T])

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            row = np.repeat(np.arange(batch.num_rows), cells.value_lengths().to_numpy(zero_copy_only=False))
            cell, count = (x.to_numpy(zero_copy_only=False) for x in cells.flatten().flatten())
            counts = np.zeros((batch.num_rows, 2 * WIDTH))
            counts[row, cell] = count
            best = (counts @ weight).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best), cells], ["word", "class", "cells"])

    # A word has at most 2 * WIDTH cells, so its list is short however often it occurs.
    by_word = (
        beside.repartition("word")
        .groupBy("word", "cell")
        .agg(F.sum("count").alias("count"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("cell", "count")).alias("cells"))
    )
    schema = "word bigint, class int, cells array<struct<cell:int,count:bigint>>"
    by_word.mapInArrow(chosen, schema).write.parquet(path)
    return beside.sparkSession.read.schema(schema).parquet(path)


def _follow(classed: DataFrame) -> np.ndarray:
    """How often classes follow each other around the given words."""
    follow = np.zeros((WIDTH, WIDTH))
    cells = classed.select("class", F.explode("cells").alias("c")).groupBy("class", "c.cell").agg(F.sum("c.count"))
    for own, cell, count in cells.collect():
        follow[(cell, own) if cell < WIDTH else (own, cell - WIDTH)] += count
    return follow


@dataclass(frozen=True)
class ClassModel:
    """Everything about classes and common words. All chances are log10."""

    common: CommonWords
    #: Chance of each class after each class, text border or unseen word.
    transitions: np.ndarray
    #: How many tokens each class has.
    sizes: np.ndarray
    total: int
    distinct: int
    seen: float
    unseen: float

    @property
    def unit(self) -> float:
        """What all counts are divided by without a model."""
        return self.total + WORD_PRIOR * (self.distinct + 1)


def train(texts: DataFrame, vocabulary: DataFrame, work: str) -> tuple[ClassModel, DataFrame]:
    """Fit the model to the column ``text``; ``vocabulary`` has its word counts.

    Also returns the rare words with ``count`` and ``class``. Rare words
    that only ever stand between other rare words share the first class.
    """
    spark = texts.sparkSession
    total, distinct, once = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)
    ).first()
    common, cut = _common_words(vocabulary)
    # The table is by far the largest part, so it is sent once and the classes by themselves.
    table = spark.sparkContext.broadcast(common.table)
    core, follow = _core_classes(texts, table)
    member = common.member.copy()
    member[:CORE_WORDS] = core[: member.size]
    for sweep in range(SWEEPS):
        shared = spark.sparkContext.broadcast(replace(common, table=None, member=member))
        beside = texts.mapInArrow(lambda batches, shared=shared: _beside_common(batches, replace(shared.value, table=table.value)), _CELLS)
        classed = _best_classes(beside, follow, f"{work}/common-{sweep}")
        found = classed.select("word", "class").toArrow()
        member = np.where(member < 0, 0, member)
        member[common.table.find(found.column("word").to_numpy().astype(np.int64).view(np.uint64))] = found.column("class").to_numpy()
        follow = _follow(classed)
        shared.destroy()
    common = replace(common, member=member)
    shared = spark.sparkContext.broadcast(replace(common, table=None))
    texts.mapInArrow(lambda batches: _beside_rare(batches, replace(shared.value, table=table.value)), _CELLS).write.parquet(f"{work}/beside")
    shared.destroy()
    table.destroy()
    beside = spark.read.schema(_CELLS).parquet(f"{work}/beside")
    follow = np.zeros((WIDTH, WIDTH))
    for cell, count in beside.where("word is null").groupBy("cell").agg(F.sum("count")).collect():
        follow[divmod(cell, WIDTH)] = count
    classed = _best_classes(beside.where("word is not null"), follow, f"{work}/rare")
    follow += _follow(classed)
    vocabulary.where((F.col("count") < cut) & (F.col("word") != END)).join(classed.select("word", "class"), "word", "left").select(
        "word", "count", F.coalesce("class", F.lit(0)).alias("class")
    ).write.parquet(f"{work}/lexicon")
    lexicon = spark.read.schema("word bigint, count bigint, class int").parquet(f"{work}/lexicon")
    sizes = np.bincount(member, common.counts, minlength=CLASSES)
    for own, count in lexicon.groupBy("class").agg(F.sum("count")).collect():
        sizes[own] += count
    overall, chance = _chances(follow)
    unseen = min(0.5, (once + 1) / (total + 2))
    model = ClassModel(
        common, np.log10(np.vstack([chance, overall])), np.log10(np.maximum(sizes, 1)), int(total), int(distinct),
        float(np.log10(1 - unseen)), float(np.log10(unseen / (distinct + 1))),
    )
    return model, lexicon


_RARE = pa.struct([("word", pa.int64()), ("before", pa.int8()), ("after", pa.int8()), ("previous", pa.int64())])


def _scored(batches: Iterable[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """Sums over the common tokens of each text, and what is needed to add its rare ones."""
    common = model.common
    logs = np.append(np.log10(common.counts + WORD_PRIOR), 0.0)
    emission = np.append(np.log10(common.counts) - model.sizes[common.member], 0.0)
    for part in W.text_slices(batches):
        tokens, row, number, own, before, after = common.read(part.column("text"))
        rows = part.num_rows
        total = lambda x: np.bincount(row, x, minlength=rows)
        end, rare = own == BORDER, own < 0
        words = tokens[~end]
        first = np.concatenate([[0], np.cumsum(total(~end))]).astype(np.int64)
        chance = np.where(rare, 0.0, model.seen + emission[number])
        both = ~rare & (before >= 0)
        chance[both] += model.transitions[before[both], own[both]]
        offsets = np.concatenate([[0], np.cumsum(total(rare))]).astype(np.int32)
        at = np.flatnonzero(rare)
        # With a common word before it, a rare word names itself as previous, which spreads the later join.
        previous = np.where(before[at] < 0, tokens[at - 1], tokens[at])
        items = [tokens[at].view(np.int64), before[at].astype(np.int8), after[at].astype(np.int8), previous.view(np.int64)]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                pa.array(W.sequence_keys(words, first).view(np.int64)),
                pa.array(np.diff(first) + 1),
                pa.array(total(~rare & ~end).astype(np.int64)),
                pa.array(total(logs[number])),
                pa.array(total(chance)),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in items], fields=list(_RARE))),
            ],
            ["id", "content", "n_tokens", "n_known", "base", "chance", "rare"],
        )


def _rare_sums(scored: DataFrame, lexicon: DataFrame, model: ClassModel) -> DataFrame:
    """What rare words add to the scores of each content."""
    transitions = F.lit(model.transitions.ravel().tolist())
    step = lambda context, own: F.get(transitions, context * WIDTH + own)
    before = lexicon.select(F.col("word").alias("previous"), F.col("class").alias("previous_class"))
    context = F.when(F.col("before") >= 0, F.col("before").cast("int")).otherwise(F.coalesce("previous_class", F.lit(UNSEEN)))
    own = F.when(
        F.col("class").isNotNull(),
        model.seen + step(context, F.col("class")) + F.log10("count") - F.get(F.lit(model.sizes.tolist()), F.col("class")),
    ).otherwise(model.unseen)
    following = F.when(F.col("after") >= 0, step(F.coalesce("class", F.lit(UNSEEN)), F.col("after").cast("int"))).otherwise(0.0)
    return (
        scored.select("content", F.inline("rare"))
        .join(lexicon, "word", "left")
        .join(before, "previous", "left")
        .groupBy("content")
        .agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + WORD_PRIOR)).alias("logs"),
            F.sum(own + following).alias("rare_chance"),
            F.count("count").alias("seen"),
            F.count("*").alias("found"),
        )
    )


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text with a model learned from the training texts.

    Tokens are the runs between white space, A to Z in lower case, and one end
    per text. Returns one row per row of ``docs``: ``<id_column>``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word frequencies alone, smoothed
    by 0.1) and ``score`` (log10 probability under the class model). A null
    text counts as empty: its end is its only token. Repeated rows and null
    ids stay; other columns are ignored. Without training texts all words are
    equally unlikely.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "class-model")
    texts = training.select(F.col(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    counts.write.parquet(f"{work}/vocabulary")
    vocabulary = spark.read.schema("word bigint, count bigint").parquet(f"{work}/vocabulary")
    model, lexicon = train(texts, vocabulary, work)
    ends = vocabulary.where(F.col("word") == END).first()
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, content bigint, n_tokens bigint, n_known bigint, base double, "
        "chance double, rare array<struct<word:bigint,before:tinyint,after:tinyint,previous:bigint>>"
    )
    rows.mapInArrow(lambda batches: _scored(batches, shared.value), schema).write.parquet(f"{work}/scored")
    scored = spark.read.schema(schema).parquet(f"{work}/scored")
    # Copies of a text give its rare words several times over; dividing by `found` evens that out.
    share = F.size("rare") / F.col("found")
    evened = lambda c: F.coalesce(F.col(c) * share, F.lit(0.0))
    end_count = ends["count"] if ends else 0
    n_known = F.col("n_known") + F.round(evened("seen")).cast("bigint") + int(end_count > 0)
    base = F.col("base") + evened("logs") + float(np.log10(end_count + WORD_PRIOR)) - F.col("n_tokens") * float(np.log10(model.unit))
    return scored.join(_rare_sums(scored, lexicon, model), "content", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("chance") + evened("rare_chance")).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth is never learned from."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
