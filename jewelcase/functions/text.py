"""Text helpers: strict integer parsing and artist-name normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer written in decimal digits with an optional sign, allowing
# surrounding XML white space (space, tab, CR, LF).
_PADDED_INTEGER = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"
# The same without any surrounding white space.
_BARE_INTEGER = r"^[+-]?[0-9]+$"


def parse_integer(col: Column, type_name: str = "bigint", allow_padding: bool = True) -> Column:
    """The integer a text holds, or null when it holds none or overflows."""
    pattern = _PADDED_INTEGER if allow_padding else _BARE_INTEGER
    return F.when(col.rlike(pattern), F.trim(col, F.lit(" \t\r\n")).try_cast(type_name))


@F.pandas_udf(T.StringType())
def artist_normal_form(names: pd.Series) -> pd.Series:
    """Surrounding white space removed, Unicode NFC, then lower case."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower()
    )
