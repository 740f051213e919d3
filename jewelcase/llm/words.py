"""Words and word shingles of texts as 64-bit hashes.

Everything here works on whole Arrow columns with numpy, so a task splits and
hashes millions of words a second without a Python loop over rows. Two
different words share a hash with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = np.multiply.accumulate(np.full(256, _BASE))


def powers(n: int) -> np.ndarray:
    """At least the first n powers of the hash base, modulo 2^64."""
    global _powers
    if n > _powers.size:
        _powers = np.multiply.accumulate(np.full(2 * n, _BASE))
    return _powers


def byte_kinds(*classes: bytes, rest: int = 0) -> np.ndarray:
    """A table from byte to kind: the bytes of the first class are kind 1, and so on."""
    table = np.full(256, rest, np.uint8)
    for kind, members in enumerate(classes, start=1):
        table[list(members)] = kind
    return table


_ALNUM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Letters and digits make words, everything else separates them.
PLAIN_WORDS = byte_kinds(_ALNUM)
#: Only the six ASCII white-space characters separate words.
SPACED_WORDS = byte_kinds(bytes(b for b in range(256) if b not in b" \t\n\v\f\r"))
#: Words and runs of punctuation are tokens of their own.
WORDS_AND_MARKS = byte_kinds(_ALNUM, bytes(b for b in range(33, 127) if b not in _ALNUM))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about max_bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[first[0] : first[-1]], first - first[0]


def split_words(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in reading order, and at which word each text begins.

    A word is a longest run of bytes of one non-zero kind. The second array
    has one entry more than there are texts. Null texts have no words.
    """
    raw, offsets = text_bytes(texts)
    if raw.size == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kind = kinds[raw]
    edge = np.empty(raw.size, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < raw.size]] = True
    at = np.flatnonzero(edge)
    length = np.diff(at, append=raw.size)
    place = np.arange(raw.size, dtype=np.int64) - np.repeat(at, length)
    hashes = np.add.reduceat(_BYTE[raw] * powers(int(length.max()))[place], at)
    words = kind[at] != 0
    return mix(hashes[words]), np.searchsorted(at[words], offsets)


def rows_of(first: np.ndarray) -> np.ndarray:
    """For each word, the number of the text it belongs to."""
    return np.repeat(np.arange(first.size - 1), np.diff(first))


def sequence_keys(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key per text for its whole word sequence; 0 without words."""
    keys = np.zeros(first.size - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if some.size:
        place = (np.arange(words.size) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
        keys[some] = mix(np.add.reduceat(mix(words + place * _STEP), first[some]))
    return keys


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words as a hash, with the text it is in, by text.

    A text with some words but fewer than ``size`` has one shingle of all of them.
    """
    factor = powers(size)
    row = rows_of(first)
    count = np.diff(first)
    full, full_row = np.empty(0, np.uint64), np.empty(0, np.int64)
    if words.size >= size:
        n = words.size - size + 1
        inside = row[:n] == row[size - 1 :]
        total = words[:n] * factor[0]
        for j in range(1, size):
            total += words[j : n + j] * factor[j]
        full, full_row = mix(total[inside]), row[:n][inside]
    short = np.flatnonzero((count > 0) & (count < size))
    if short.size == 0:
        return full, full_row
    total = count[short].astype(np.uint64)
    for j in range(size - 1):
        longer = count[short] > j
        total[longer] += words[first[short[longer]] + j] * factor[j]
    hashes, rows = np.concatenate([full, mix(total)]), np.concatenate([full_row, short])
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def counted_items(items: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make repeats in one text distinct items, so that sets of items are multisets.

    Returns the items sorted within each text, and their texts. Works on the
    upper 48 bits of the hashes and on up to 65,536 texts at once.
    """
    key = np.sort((row.astype(np.uint64) << np.uint64(48)) | (items >> np.uint64(16)))
    if key.size == 0:
        return key, row
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    nth = np.arange(key.size) - np.repeat(new, np.diff(new, append=key.size))
    item = (key & np.uint64((1 << 48) - 1)) + nth.astype(np.uint64) * _STEP
    return mix(item), (key >> np.uint64(48)).astype(np.int64)


class HashTable:
    """A fixed map from 64-bit hashes to their numbers 0, 1, ..., looked up by whole arrays."""

    def __init__(self, keys: np.ndarray):
        bits = max(10, int(keys.size * 4).bit_length())
        while not self._fill(keys.astype(np.uint64), bits):
            bits += 1

    def _fill(self, keys: np.ndarray, bits: int) -> bool:
        self.shifts = [np.uint64(s) for s in range(0, 64 - bits + 1, max(1, (64 - bits) // 5))][:6]
        self.mask = np.uint64((1 << bits) - 1)
        self.key = np.zeros(1 << bits, np.uint64)
        self.number = np.full(1 << bits, -1, np.int32)
        left = np.arange(keys.size)
        for shift in self.shifts:
            slot = ((keys[left] >> shift) & self.mask).astype(np.int64)
            free = self.number[slot] < 0
            self.number[slot[free]] = left[free]
            self.key[slot[free]] = keys[left[free]]
            left = left[self.number[slot] != left]
            if left.size == 0:
                return True
        return False

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for those not in the map."""
        slot = (hashes & self.mask).astype(np.int64)
        number = self.number[slot]
        found = np.where(self.key[slot] == hashes, number, -1)
        # A free first slot proves absence; only taken ones lead on to the next.
        left = np.flatnonzero((found < 0) & (number >= 0))
        for shift in self.shifts[1:]:
            if left.size == 0:
                break
            slot = ((hashes[left] >> shift) & self.mask).astype(np.int64)
            number = self.number[slot]
            hit = (self.key[slot] == hashes[left]) & (number >= 0)
            found[left[hit]] = number[hit]
            left = left[~hit & (number >= 0)]
        return found
