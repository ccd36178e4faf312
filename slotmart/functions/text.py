"""Text rules: enum spelling, capacity and case-and-accent-insensitive equality."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.schemas import Capacity


def enum_ok(col: Column, allowed: Sequence[str]) -> Column:
    """True when the value is NULL or equals an allowed value ignoring case only.

    White space is not trimmed, so ``' Male'`` fails.
    """
    return col.isNull() | F.lower(col).isin([a.lower() for a in allowed])


def canonical_enum(col: Column, allowed: Sequence[str]) -> Column:
    """The declared spelling of an allowed value; other values unchanged."""
    out = col
    low = F.lower(col)
    for a in reversed(allowed):
        out = F.when(low == a.lower(), F.lit(a)).otherwise(out)
    return out


def text_size(col: Column, cap: Capacity) -> Column:
    """Length in code points, or in UTF-8 bytes for byte-sized columns."""
    if cap.unit == "bytes":
        return F.octet_length(col).cast("long")
    return F.char_length(col).cast("long")


def over_capacity(col: Column, cap: Capacity) -> Column:
    """True when a non-NULL value is longer than its declared size."""
    return F.coalesce(text_size(col, cap) > F.lit(cap.limit), F.lit(False))


def _fold_one(s: str | None) -> str | None:
    if s is None:
        return None
    t = unicodedata.normalize("NFKD", s)
    t = "".join(ch for ch in t if not unicodedata.combining(ch)).casefold()
    t = unicodedata.normalize("NFKD", t)
    return "".join(ch for ch in t if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold_one, na_action="ignore")


def fold_text(col: Column) -> Column:
    """Comparison key for text that ignores case and accents.

    Compatibility decomposition, combining marks dropped, Unicode case folding.
    Spaces and other characters are kept. Runs as an Arrow-batched pandas UDF;
    Spark has no built-in for compatibility decomposition.
    """
    return _fold_udf(col)
