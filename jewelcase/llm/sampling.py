"""Choosing training rows: held-out folds, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, all if there are fewer, chosen by a hash of their key.

    The choice doesn't depend on how the rows are partitioned.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(size / count * (1 << 30)))
