"""Schema evolution: a column added to a table that already has files.

Parquet files written before the change lack the column. Reading old and new
files together with the declared schema (or with ``mergeSchema``) gives one
table in the current layout, with NULL in the added column for old rows; new
writes simply use the current layout. Nothing is rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.schemas import TableSpec


def add_column(table: DataFrame, name: str, data_type: T.DataType) -> DataFrame:
    """The table with a nullable last column ``name``, NULL on every existing row."""
    return table.withColumn(name, F.lit(None).cast(data_type))


def read_layouts(spark: SparkSession, paths: Sequence[str], spec: TableSpec) -> DataFrame:
    """Read folders written in older and current layouts as one current table."""
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    cols = []
    for name, dtype in spec.columns:
        if name in merged.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return merged.select(*cols)
