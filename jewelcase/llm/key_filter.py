"""A filter of fixed size for any number of 64-bit keys.

It never misses a key that was put in, but may let others pass. So it can
decide what is worth counting or comparing, while its size stays the same
however many keys there are: more keys only let more others pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^26 bits are 8 MB.
FILTER_BITS = 26


class KeyFilter:
    """One bit for each value of the keys' upper bits."""

    def __init__(self, bits: int = FILTER_BITS):
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << (bits - 6), np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self.shift
        return (self.slots[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0

    def with_keys(self, keys: DataFrame, column: str) -> KeyFilter:
        """This filter with the keys of a bigint column added.

        Keys become bits where they are; only slots with a bit come to the
        driver, at most one row for each slot of the filter.
        """
        place = F.shiftrightunsigned(column, int(self.shift))
        slots = (
            keys.select(F.shiftright(place, 6).alias("slot"), (place % 64).cast("int").alias("bit"))
            .groupBy("slot")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
            .toArrow()
        )
        more = KeyFilter(64 - int(self.shift))
        more.slots[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy().view(np.uint64)
        more.slots |= self.slots
        return more
