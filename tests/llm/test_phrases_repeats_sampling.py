"""Phrase mining, repeated-text removal and resampling against plain versions.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jewelcase.llm import importance, phrases, repeated_text
from jewelcase.llm.suffix_order import suffix_array

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, id string, row string, n bigint"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "id", "row", 7) for i, (text, lang) in enumerate(rows)], SCHEMA)


def prose(rng, n, words):
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))


@given(st.lists(st.integers(0, 3), max_size=40))
@settings(max_examples=400, deadline=None)
def test_suffix_array_is_the_order_of_all_suffixes(symbols):
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def collocations_by_counting_all(rows, least, best):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in totals.items():
        frequent = {p: c for p, c in counts[lang].items() if c >= least}
        held = {
            p[i:j]
            for p, c in frequent.items()
            for i in range(len(p))
            for j in range(i + 1, len(p) + 1)
            if j - i < len(p) and frequent[p[i:j]] == c
        }
        ranked = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in held:
                score, k = min((1000 * a * n // (frequent[p[:k]] * frequent[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), frequent[p[:k]], frequent[p[k:]]))
        ranked.sort()
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(ranked[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("sampled, least_in_sample", [(1, 1), (3, 2), (1 << 20, 1)])
def test_collocations_equal_a_full_count_whatever_the_sample_proposes(spark, sampled, least_in_sample):
    rng = random.Random(5)
    words = ["New", "york", "CITY", "é", "日本", "a", "b", "c1", "d-e", "x"]
    rows = [(prose(rng, 60, words), rng.choice(["en", "de", None, "und"])) for _ in range(60)]
    rows += [("new york city hall steps", "en")] * 9 + [(None, "en"), ("", None), (" .\n,", "fr"), ("z" * 30_000, "en")]
    found = phrases.collocations(
        table(spark, rows), least=8, best=40, sampled=sampled, least_in_sample=least_in_sample, filter_bits=16
    )
    assert sorted(map(tuple, found.collect())) == collocations_by_counting_all(rows, 8, 40)


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_001
    counts = spark.createDataFrame(
        [("en", "", 10**15), ("en", "a", big + 6), ("en", "b", big + 2), ("en", "a b", big)], "lang string, phrase string, count bigint"
    )
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a, **k: counts)
    assert phrases.collocations(counts).first()["score"] == 1000 * big * 10**15 // ((big + 6) * (big + 2))


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(table(spark, [])).count() == 0


def without_repeats_by_counting_all(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    out = []
    for x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", gone)]
        out.append((bytes(b for b, g in zip(x, gone) if not g), spans))
    return out


def texts_with_repeats(rng):
    letters = "abcdefgh é日"
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [make(n) for n in (99, 100, 101, 163, 164, 230, 900)]
    texts = [make(rng.randint(0, 300)) + rng.choice(passages) + make(rng.randint(0, 90)) for _ in range(80)]
    edited = [t[:k] + "#" + t[k + 1 :] for t in texts[:20] for k in (150, 260)]
    twice = make(200)
    periodic = ["ab" * 400, "a" * 1000, "a" * 99, "a" * 100, make(30) + "ab" * 60]
    return texts + edited + periodic + [twice + make(5) + twice, None, "", "", texts[0], make(140_000) + passages[6]]


@pytest.mark.parametrize("group", [1, 4, 1024])
def test_repeated_text_equals_a_comparison_of_all_strings(spark, group):
    texts = texts_with_repeats(random.Random(7))
    docs = table(spark, [(t, None) for t in texts]).repartition(5)
    found = {r["doc_id"]: r for r in repeated_text.without_repeats(docs, length=100, group=group, filter_bits=10).collect()}
    for i, (kept, spans) in enumerate(without_repeats_by_counting_all(texts, 100)):
        assert (bytes(found[i]["kept"]), [tuple(s) for s in found[i]["removed"]]) == (kept, spans), i


def test_surroundings_that_look_the_same_around_some_strings_are_compared_once(spark):
    # All have the same 31 bytes before the core and the same 63 after it, and differ further away.
    cases = [(1, n, bytes([n]) * 32 + b"b" * 31, b"a" * 63) for n in range(50)]
    cases = spark.createDataFrame(cases, "core bigint, surroundings bigint, before binary, after binary")
    found, large = repeated_text._compared_in_parts(cases, 32, group=40)
    assert large.isEmpty()
    assert sorted((r["surroundings"], r["strings"]) for r in found.collect()) == [(n, 1 << 31 | 1) for n in range(50)]


def test_repeated_text_keeps_null_and_repeated_ids(spark):
    rows = [(None, "x" * 10), (None, None), (3, "y" * 500), (3, "unlike")]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in found.collect()) == [(0, b""), (0, b"x" * 10), (3, b""), (3, b"unlike")]
    assert repeated_text.without_repeats(table(spark, [])).count() == 0


def resampled_by_hand(texts, target, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 10_000 for x in runs]

    documents = [features(t) for t in texts]
    s = collections.Counter(b for _, f in documents for b in f)
    t = collections.Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for i, (n, found) in enumerate(documents):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((-x[3], i) for i, x in enumerate(scored) if x[0] >= 20)
    rank = {i: n for n, (_, i) in enumerate(order[: percent * len(order) // 100], 1)}
    return {i: (*x[1:], rank.get(i)) for i, x in enumerate(scored)}


def test_resampling_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(9)
    # Few frequent words, so that most runs take the way for rare ones.
    monkeypatch.setattr(importance.frequent_vocabulary, "__defaults__", (4, 3))
    words = ["The", "cat", "sat", "ÉTÉ", "été", "日本語", "x9", "w" * 63, "v" * 64, "u" * 200, "rare-word"]
    texts = [prose(rng, rng.randint(0, 70), words) for _ in range(150)] + [None, "", "...", "one two", "Z" * 70_000, "a b " * 9_000]
    target = [prose(rng, 30, words[:5]) for _ in range(5)] + [None]
    found = importance.resample(table(spark, [(t, None) for t in texts]), table(spark, [(t, None) for t in target]), percent=30)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == resampled_by_hand(texts, target, 30)


def test_resampling_with_empty_tables_and_repeated_rows(spark):
    empty = table(spark, [])
    assert importance.resample(empty, empty).count() == 0
    text = "some words " * 20
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id bigint, text string")
    ranks = [(r["doc_id"], r["rank"]) for r in importance.resample(docs, empty, percent=100).collect()]
    assert sorted(n for _, n in ranks if n) == [1, 2, 3]
    assert (2, None) in ranks
