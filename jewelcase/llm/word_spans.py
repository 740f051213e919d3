"""Words of texts as byte ranges, for operators that need their bytes as well as their hashes."""

from __future__ import annotations

import numpy as np

from jewelcase.llm import words as W

#: Words are hashed in parts of about so many bytes.
PART_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = W.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def word_spans(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; ``inside`` says for each byte value whether it belongs to words.

    ``offsets`` says where each text starts; no word crosses from one text into the next.
    """
    word = inside[raw]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    start[first] = word[first]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    end[last] = word[last]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def spread(starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one range after the other."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum()), dtype=np.int64) + np.repeat(starts - before, length)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    hashes = np.empty(starts.size, np.uint64)
    part = 0
    while part < starts.size:
        stop = max(part + 1, int(np.searchsorted(ends, starts[part] + PART_BYTES)))
        length = ends[part:stop] - starts[part:stop]
        at = spread(starts[part:stop], length)
        place = at - np.repeat(starts[part:stop], length)
        sums = np.add.reduceat(_BYTE[raw[at]] * W.powers(int(length.max()))[place], np.cumsum(length) - length)
        hashes[part:stop] = W.mix(sums)
        part = stop
    return hashes
