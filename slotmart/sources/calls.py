"""The call log: one row per procedure call, possibly delivered twice.

Calls are applied in call order, ``CalledAt`` then ``CallID``. A retried call
arrives as an identical copy with the same ``CallID``, so keeping one row per
``CallID`` is exact. The de-duplication is a hash shuffle on ``CallID``, which
is unique per call and therefore never skewed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.schemas import CALL_LOG
from slotmart.sources.tables import read_table

CALL_ORDER: tuple[str, str] = ("CalledAt", "CallID")


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CALL_LOG)


def distinct_calls(
    calls: DataFrame,
    call_types: str | Iterable[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct call of the given types, keeping only ``columns``.

    ``CallID``, ``CalledAt`` and ``CallType`` are always kept. Selecting the
    needed columns before the de-duplication lets the scan read only those.
    """
    types = [call_types] if isinstance(call_types, str) else list(call_types)
    keep = ["CallID", "CalledAt", "CallType"]
    for c in columns or []:
        if c not in keep:
            keep.append(c)
    return (
        calls.where(F.col("CallType").isin(types))
        .select(*keep)
        .dropDuplicates(["CallID"])
    )
