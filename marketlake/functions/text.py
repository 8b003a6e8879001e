"""Text folding for case- and accent-insensitive matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(text: str | None) -> str | None:
    """Unicode case folding, then removal of combining marks after canonical
    decomposition; every other character, spaces included, is kept."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def folded(c: Column | str) -> Column:
    """The folded form of a text column (Arrow-batched). Apply it to distinct values,
    such as category names, not to every row of a large table."""
    return _fold(F.col(c) if isinstance(c, str) else c)
