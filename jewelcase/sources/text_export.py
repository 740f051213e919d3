"""Tab-separated text output of any result.

A header of upper-cased column labels, then one line per row. Text values are
wrapped in single quotes with no escaping, numbers are written plainly
(prices with exactly two decimals) and a null is the bare word ``null``. The
format is for people; read Parquet back when a program needs the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jewelcase.schema import ASIN_LENGTH


def header_line(columns: list[str]) -> str:
    return "\t".join(c.upper() for c in columns)


def quote_value(col: Column, dtype: T.DataType, pad: int | None = None) -> Column:
    """One field: quoted text, plain numbers, ``null`` for null."""
    if isinstance(dtype, T.StringType):
        text = F.rpad(col, pad, " ") if pad else col
        # rpad would cut a longer value; keep it whole instead.
        if pad:
            text = F.when(F.length(col) >= pad, col).otherwise(text)
        shown = F.concat(F.lit("'"), text, F.lit("'"))
    elif isinstance(dtype, T.DecimalType):
        shown = col.cast(T.DecimalType(38, dtype.scale)).cast("string")
    else:
        shown = col.cast("string")
    return F.coalesce(shown, F.lit("null"))


def format_line(df: DataFrame, columns: list[str], pad_asin: bool = False) -> Column:
    """The text line of each row of ``df`` for ``columns``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [
        quote_value(F.col(c), types[c], ASIN_LENGTH if pad_asin and c == "asin" else None)
        for c in columns
    ]
    return F.concat_ws("\t", *parts)


def export_tsv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write any result as tab-separated text: the header, then its rows.

    With ``order`` the rows are sorted globally; part files in name order
    then hold the lines in order. The header is written even for no rows.
    """
    spark = df.sparkSession
    rows = df.orderBy(*order) if order else df
    header = spark.createDataFrame([(header_line(df.columns),)], "line string")
    header.unionByName(rows.select(format_line(rows, df.columns).alias("line"))).write.mode(
        "errorifexists"
    ).text(path)
