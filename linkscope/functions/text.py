"""Text columns: bytes to text, display decoding and case/accent folding."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers need not have this package installed: its UDFs travel with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The curated tables store titles and categories as CHAR(255): at most 255 characters.
TEXT_CHARS = 255


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str, max_chars: int | None = TEXT_CHARS) -> Column:
    """Bytes as UTF-8 text, NULL when they are not valid UTF-8, cut to `max_chars` characters (None: whole).

    Accepts binary or string columns; strings pass through unchanged apart from the cut.
    """
    text = F.try_validate_utf8(_col(c).cast("string"))
    return text if max_chars is None else F.substring(text, 1, max_chars)


def decode_binary_columns(df: DataFrame) -> DataFrame:
    """Decode every binary column to text for display; ill-formed bytes become U+FFFD.

    Chosen by column type, so existing strings are never touched.
    """
    return df.select(
        *[
            F.make_valid_utf8(F.col(f.name).cast("string")).alias(f.name)
            if isinstance(f.dataType, T.BinaryType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fold_value(text: str) -> str:
    """Decompose (NFD), drop combining marks, then case-fold: 'Café' and 'CAFE' fold alike."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Vectorized `fold_value`; NULL stays NULL. Apply it to distinct values, not to every row."""
    return values.map(fold_value, na_action="ignore")
