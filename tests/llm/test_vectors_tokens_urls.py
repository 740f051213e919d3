"""Exact vector search, byte-pair encoding and dated URL lists against plain versions."""

import datetime as dt
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from jewelcase.llm import bpe, url_filter, vector_search


def test_vector_search_matches_all_scores(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-3, 3) for _ in range(rng.choice([6, 6, 4]))]) for i in range(120)]
    odd = [(7, rows[7][1]), (200, None), (None, [1] * 6), (201, []), (202, [9] * 6), (203, [9] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<int>")
    queries = vectors.where("vec_id % 10 = 0")
    valid = {i: v for i, v in rows + odd if i is not None and v is not None}
    want = set()
    for q in (i for i in valid if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    for part in (vector_search.PART_COMPONENTS, 30):
        got = vector_search.top_k(queries, vectors, part_components=part).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_vectors_that_cannot_be_scored_are_null(spark):
    rows = [(0, [0.5, -0.001]), (1, [float("nan")]), (2, [float("inf")]), (3, [None, 1.0]), (4, None), (5, [1e30])]
    df = spark.createDataFrame(rows, "vec_id int, e array<float>")
    got = dict(df.select("vec_id", vector_search.quantised(df["e"]).alias("q")).collect())
    assert got == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: [float(np.float32(1e30)) * 256]}


def test_very_large_components_are_scored_exactly(spark):
    rows = [(0, [1e5, 1.0]), (1, [1e5, 2.0]), (2, [1e5, -2.0]), (3, [2.0**40, -(2.0**40)]), (4, [2.0**40, -(2.0**40) + 1]), (5, [1e30, 0.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, e array<double>").select("vec_id", vector_search.quantised(F.col("e")).alias("vector"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = set()
    for q in whole:
        score = {i: max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q}
        want |= {(q, n, i, score[i]) for n, i in enumerate(sorted(score, key=lambda i: (-score[i], i)), 1)}
    assert {tuple(r) for r in vector_search.top_k(vectors, vectors, k=6).collect()} == want


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(bpe.word_tokenizer_path())


def test_encoding_and_decoding_match_the_tokenizers_library(spark, vocabulary):
    rng = random.Random(1)
    symbols = [t.removesuffix("</w>") for t in vocabulary.tokens if t.isascii()]
    texts = [None, "", " \n", "It's <|endoftext|>We'LL <|startoftext|>", "ΣΑΣ İ é", "a\x1cb", "tab\tnbsp x"]
    texts += ["".join(rng.choice(symbols) for _ in range(n)) for n in (1, 5, 50, 500, 4000)]
    texts += ["".join(rng.choice("ab") for _ in range(3000)), "é" * 2000, "x" * 5000]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x250), 32])) for _ in range(80)) for _ in range(60)]
    library = tokenizers.Tokenizer.from_file(bpe.word_tokenizer_path())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    for row in bpe.round_trip(docs, bpe.word_tokenizer_path()).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert "".join(bpe.Decoder(vocabulary).decode(ids)) == text
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.token_ids(docs.limit(0), bpe.word_tokenizer_path()).count() == 0


def test_decoder_joins_bytes_of_split_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    ids = library.encode("né 漢字 \U0001f600 ok").ids
    decoder = bpe.Decoder(bpe.Vocabulary.read(path))
    assert "".join(decoder.decode(ids)) == "né 漢字 \U0001f600 ok"


def test_urls_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [
        ("ads", "bad.example.com", "add", day(10)),
        ("ads", "bad.example.com", "add", day(10)),
        ("ads", "bad.example.com", "remove", day(100)),
        ("ads", "example.org/x/y", "add", day(0)),
        ("ads", "gone.net", "add", day(5)),
        ("ads", "gone.net", "remove", day(5)),
        (None, "example.com", "add", day(0)),
    ]
    urls = [
        ("http://bad.example.com/a", 9, False),
        ("http://bad.example.com/a", 10, True),
        ("HTTPS://u@www.BAD.example.com.:80/a?b", 99, True),
        ("http://bad.example.com/a", 100, False),
        ("http://notbad.example.com", 50, False),
        ("http://example.org/x/y/z", 300, True),
        ("http://example.org/x/yz", 300, False),
        ("http://gone.net", 6, False),
        ("no url", 50, False),
        (None, 50, False),
        ("http://bad.example.com/a", None, False),
    ]
    rows = [(n, u, None if d is None else day(d), "x") for n, (u, d, _) in enumerate(urls)]
    captures = spark.createDataFrame(rows + rows[1:2], "page_id int, url string, fetched_at timestamp, entry string")
    listed = spark.createDataFrame(entries, "list string, entry string, action string, at timestamp")
    got = url_filter.filter_captures(captures, listed).collect()
    assert len(got) == len(rows) + 1
    assert {r.capture.page_id: r.blocked for r in got} == {n: b for n, (_, _, b) in enumerate(urls)}
    assert not any(r.blocked for r in url_filter.filter_captures(captures, listed.limit(0)).collect())
    assert url_filter.filter_captures(captures.limit(0), listed).collect() == []
