"""Table-level building blocks: conform, default, key, link and append rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.operators.keys import max_key, number_rows
from slotmart.schemas import TableSpec

# Columns whose default is the time of the change: order date, review date and
# the audit timestamp.
NOW_DEFAULTS = {"shop_orders": "OrderDate", "reviews": "ReviewDate", "audit_log": "Timestamp"}


def converted(value: Column, dtype: T.DataType) -> Column:
    """The value as ``dtype``; NULL if its text has no exact equal there.

    A date needs year, month and day. A number with more decimals than the type
    holds does not convert, since it would be rounded.
    """
    found = value.try_cast(dtype)
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return F.when(value.cast("string").rlike(r"^\s*\d{4,}-\d{1,2}-\d{1,2}"), found)
    if isinstance(dtype, T.DecimalType):
        return F.when(value.try_cast(T.DecimalType(38, 18)) == found, found)
    return found


def _fails(name: str, dtype: T.DataType) -> Column:
    return F.col(name).isNotNull() & converted(F.col(name), dtype).isNull()


def convertible(raw: DataFrame, spec: TableSpec) -> Column:
    """Whether all values of a row convert; never NULL."""
    failed = [_fails(name, dtype) for name, dtype in spec.columns if name in raw.columns and not isinstance(dtype, T.StringType)]
    return ~reduce(Column.__or__, failed, F.lit(False))


def unconverted(raw: DataFrame, spec: TableSpec) -> Column:
    """Array of (ColumnName, Value) for the values of a row that do not convert."""
    failed = [
        F.when(
            _fails(name, dtype),
            F.struct(F.lit(name).alias("ColumnName"), F.col(name).cast("string").alias("Value")),
        )
        for name, dtype in spec.columns
        if name in raw.columns
    ]
    return F.array_compact(F.array(*failed))


def conform_schema(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Input coerced to the declared types, in declared order.

    Text becomes dates, timestamps, numbers or decimals; a value that does not
    convert becomes NULL and its column is named in the added ``_unconverted``
    array. Declared columns missing from the input are NULL; extra input columns
    are dropped.
    """
    cols = [
        (converted(F.col(name), dtype) if name in raw.columns else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in spec.columns
    ]
    return raw.select(*cols, F.transform(unconverted(raw, spec), lambda x: x.ColumnName).alias("_unconverted"))


def apply_defaults(rows: DataFrame, spec: TableSpec, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Fill the columns the rows omit with their declared defaults.

    Only omitted columns are filled; a column given as NULL stays NULL. Time
    defaults take ``as_of`` (the local time of the session when not given).
    """
    if isinstance(as_of, Column):
        now = as_of
    elif as_of is not None:
        # Written as text so that the wall-clock time is kept in any session zone.
        now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        now = F.localtimestamp()
    out = rows
    for name, value in spec.defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(spec.type_of(name)))
    stamp = NOW_DEFAULTS.get(spec.name)
    if stamp and stamp not in out.columns:
        out = out.withColumn(stamp, now.cast(spec.type_of(stamp)))
    return out


def assign_keys(
    rows: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Number new rows in ``order_by`` from the largest existing key + 1, or from 1."""
    return number_rows(rows, list(order_by), key, max_key(existing, key))


def link_child_keys(
    children: DataFrame, parents: DataFrame, key: str, on: str = "RequestID"
) -> DataFrame:
    """Give child rows the key just generated for their parent request."""
    return children.join(parents.select(on, key), on)


def append_rows(table: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with rows added; columns the rows do not give are NULL."""
    return table.select(*spec.names).unionByName(
        conform_schema(rows, spec).drop("_unconverted"), allowMissingColumns=False
    )
