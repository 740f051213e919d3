"""Byte-pair encoding and decoding as streaming transducers.

Merges of a word are applied by priority, so a token can depend on text to its
right, but only through a chain of merges of ever higher priority. The longest
such chain follows from the merge list. Once that many symbols behind the start
of a token have been read, no later text can change it: it is emitted, and its
symbols are forgotten. A word of any length is thus encoded in constant memory
and in time linear in its length. Decoding turns tokens into bytes and bytes
into text with a state machine that holds back incomplete characters.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.llm import words as W

#: Distinct space-separated pieces a task remembers before it starts afresh.
REMEMBERED = 1 << 18
#: Tokens that are decoded at a time.
DECODED = 1 << 14
_NO_MERGE = 1 << 60

_SPACE = r"\t-\r\x20\x85\p{Z}"
_PIECES = regex.compile(f"[^{_SPACE}]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, Unicode doesn't


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says about words that end in a suffix symbol."""

    tokens: dict[str, int]
    merges: list[tuple[str, str]]
    suffix: str
    pattern: str
    special: dict[str, int] = field(default_factory=dict)
    byte_level_decoder: bool = False

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file (JSON)."""
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        steps = (whole["pre_tokenizer"] or {}).get("pretokenizers", [])
        return cls(
            tokens=whole["model"]["vocab"],
            merges=[tuple(m if isinstance(m, list) else m.split(" ")) for m in whole["model"]["merges"]],
            suffix=whole["model"].get("end_of_word_suffix") or "",
            pattern=next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), ""),
            special={t["content"]: t["id"] for t in whole["added_tokens"]},
            byte_level_decoder=(whole["decoder"] or {}).get("type") == "ByteLevel",
        )


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """How many symbols from the start of a token settle it, whatever follows.

    A merge (u, v) can fail only if a part at the right edge of v was taken
    before by a merge of higher priority with what follows; that merge in turn
    depends on text up to its own reach. Going through the merges by priority
    gives every reach from earlier ones.
    """
    made: dict[str, tuple[int, str]] = {}
    ranks: dict[str, list[int]] = {}
    reaches: dict[str, list[int]] = {}
    size = lambda symbol: len(symbol.removesuffix(suffix)) if suffix else len(symbol)
    longest = 1
    for rank, (left, right) in enumerate(merges):
        whole = size(left) + size(right)
        reach, part, before = whole, right, rank
        while True:
            # The merges that take `part` from the left side, of higher priority than what takes it here.
            n = bisect_left(ranks.get(part, ()), before)
            if n:
                reach = max(reach, whole - size(part) + reaches[part][n - 1])
            if part not in made:
                break
            before, part = made[part]
        made.setdefault(left + right if not suffix else left.removesuffix(suffix) + right, (rank, right))
        ranks.setdefault(left, []).append(rank)
        so_far = reaches.setdefault(left, [])
        so_far.append(max(reach, so_far[-1]) if so_far else reach)
        longest = max(longest, reach)
    return longest


class Encoder:
    """Encodes texts; remembers the ids of a bounded number of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, suffix = vocabulary.tokens, vocabulary.suffix
        self._inner = np.array([tokens[s] for s in byte_symbols()])
        self._last = np.array([tokens[s + suffix] for s in byte_symbols()])
        pairs = {(tokens[a] << 24) | tokens[b]: (rank << 24) | tokens[a + b] for rank, (a, b) in enumerate(vocabulary.merges)}
        self._pair = pairs
        self._pairs = W.HashTable(W.mix(np.array([*pairs], np.uint64)))
        self._merged = np.array([*pairs.values(), _NO_MERGE])
        # The last symbol of a buffer may yet turn out to end the word.
        self.lookahead = sufficient_lookahead(vocabulary.merges, suffix) + 1
        self._window = 2 * self.lookahead
        self._words = regex.compile(vocabulary.pattern.replace(r"[^\s", f"[^{_SPACE}"))
        self._special = {s: n.to_bytes(4, "little") for s, n in vocabulary.special.items()}
        self._split = re.compile("|".join(f"({re.escape(s)})" for s in vocabulary.special) or r"(?!)")
        self._known: dict[str, bytes] = {}
        self._size = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, number in tokens.items():
            self._size[number] = len(token.removesuffix(suffix) or token)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges of many words side by side, in each the one of highest priority first."""
        done = []
        while symbols.size:
            merged = np.full(symbols.size, _NO_MERGE)
            pair = (symbols[:-1].astype(np.uint64) << np.uint64(24)) | symbols[1:].astype(np.uint64)
            merged[:-1] = np.where(word[1:] == word[:-1], self._merged[self._pairs.find(W.mix(pair))], _NO_MERGE)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(first, append=word.size)
            best = np.minimum.reduceat(merged, first)
            going = np.repeat(best != _NO_MERGE, length)
            done.append((symbols[~going], word[~going]))
            at = np.flatnonzero(going & (merged == np.repeat(best, length)))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])] if at.size else at
            symbols[at] = merged[at] & 0xFFFFFF
            going[at + 1] = False
            symbols, word = symbols[going], word[going]
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _settle(self, symbols: list[int]) -> list[int]:
        """Apply the merges of one word, the one of highest priority first."""
        pair = self._pair
        best = [pair.get((a << 24) | b, _NO_MERGE) for a, b in zip(symbols, symbols[1:])]
        while best and (top := min(best)) != _NO_MERGE:
            at = best.index(top)
            symbols[at : at + 2] = [top & 0xFFFFFF]
            del best[at]
            if at < len(best):
                best[at] = pair.get((symbols[at] << 24) | symbols[at + 1], _NO_MERGE)
            if at:
                best[at - 1] = pair.get((symbols[at - 1] << 24) | symbols[at], _NO_MERGE)
        return symbols

    def long_word(self, data: bytes) -> Iterator[int]:
        """Ids of one word, each given as soon as no later byte can change it."""
        start = 0
        while len(data) - start > self._window:
            read = 0
            for token in self._settle(self._inner[[*data[start : start + self._window]]].tolist()):
                if read + self.lookahead > self._window:
                    break
                yield token
                read += int(self._size[token])
            start += read
        yield from self._settle([*self._inner[[*data[start:-1]]].tolist(), int(self._last[data[-1]])])

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of text without white space and remember them."""
        words, ends = [], []
        for piece in pieces:
            if not piece.isascii():
                # Letters change case one by one, so a final sigma is no special case.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            words += self._words.findall(piece.lower())
            ends.append(len(words))
        data = [w.encode() for w in words]
        length = np.fromiter(map(len, data), np.int64, len(data))
        streamed = np.flatnonzero(length > self._window)
        for n in streamed:
            data[n], data_n = b"", data[n]
            words[n] = np.fromiter(self.long_word(data_n), np.int64)
        length[streamed] = 0
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self._inner[raw]
        last = np.cumsum(length)[length > 0] - 1
        symbols[last] = self._last[raw[last]]
        symbols, word = self._merge(symbols, np.repeat(np.arange(length.size), length))
        if streamed.size:
            symbols = np.concatenate([symbols, *(words[n] for n in streamed)])
            word = np.concatenate([word, *(np.full(words[n].size, n) for n in streamed)])
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        ids = symbols.astype("<u4").tobytes()
        start = 0
        for piece, stop in zip(pieces, (4 * np.searchsorted(word, ends)).tolist()):
            self._known[piece] = ids[start:stop]
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        split = [self._parts(text) for text in texts]
        self._known.update(self._special)
        self._learn([*set().union(*split).difference(self._known)])
        return [b"".join(map(self._known.__getitem__, parts)) for parts in split]

    def _parts(self, text: str) -> list[str]:
        """Special tokens and the pieces between white space."""
        if self._special and self._split.search(text):
            parts = filter(None, self._split.split(text))
            return [x for part in parts for x in ([part] if part in self._special else _pieces(part))]
        return _pieces(text)


def _pieces(text: str) -> list[str]:
    if any(c in text for c in _SEPARATORS):
        return _PIECES.findall(text)
    return text.split()


class Decoder:
    """Turns ids into text piece by piece; incomplete characters wait for their rest.

    Where the tokenizer file names no decoder, tokens are joined by a space.
    """

    def __init__(self, vocabulary: Vocabulary):
        every = {**vocabulary.tokens, **vocabulary.special}
        self._bytes = [b""] * (max(every.values()) + 1)
        back = {s: b for b, s in enumerate(byte_symbols())}
        self._joint = b"" if vocabulary.byte_level_decoder else b" "
        for token, number in every.items():
            if vocabulary.byte_level_decoder and token not in vocabulary.special:
                self._bytes[number] = bytes(back[c] for c in token)
            else:
                self._bytes[number] = token.encode()

    def decode(self, ids: Sequence[int] | np.ndarray) -> Iterator[str]:
        """Text as it becomes certain, part by part."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        joint = b""
        for start in range(0, len(ids), DECODED):
            part = np.asarray(ids[start : start + DECODED]).tolist()
            yield state.decode(joint + self._joint.join(map(self._bytes.__getitem__, part)))
            joint = self._joint
        yield state.decode(b"", final=True)


def _encoded(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in W.text_slices(batches):
        ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])


def _with_digests(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Encode texts, and decode the ids again in the same task."""
    decoder = Decoder(vocabulary)
    for batch in _encoded(batches, vocabulary):
        counts, ids, texts = [], [], []
        for row in batch.column("ids"):
            data = row.as_buffer()
            text = hashlib.sha256()
            for part in decoder.decode(np.frombuffer(data, "<u4")):
                text.update(part.encode())
            counts.append(data.size // 4)
            ids.append(hashlib.sha256(data).hexdigest())
            texts.append(text.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string()), batch.column("ids")],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
        )


def token_ids(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text.

    Returns one row per input row: ``<id_column>`` and ``ids``, the ids as
    little-endian unsigned 32-bit integers in one binary value. A null text is
    encoded as an empty one, which has no ids; repeated rows and null ids stay
    as they are; other columns are ignored. The tokenizer file is read once,
    where the job is started.
    """
    return _in_tasks(_encoded, "ids binary", docs, tokenizer_path, id_column, text_column)


def round_trip(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text, decoded again to let readers verify them.

    Like ``token_ids``, with ``n_tokens``, ``ids_sha256`` (digest of ``ids``)
    and ``decoded_sha256`` (digest of the decoded text in UTF-8) before ``ids``.
    """
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"
    return _in_tasks(_with_digests, columns, docs, tokenizer_path, id_column, text_column)


def _in_tasks(step, columns: str, docs: DataFrame, tokenizer_path: str, id_column: str, text_column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_path))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {columns}"
    return texts.mapInArrow(lambda batches: step(batches, shared.value), schema).withColumnRenamed("id", id_column)


def word_tokenizer_path() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens, digests of ids and decoded text."""
    return round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), word_tokenizer_path()).drop("ids")
