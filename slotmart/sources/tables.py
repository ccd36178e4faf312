"""Read the stored tables with their declared schema.

Tables are Parquet, one folder or file per table named ``<table>.parquet``
under a root folder. Reading always passes the declared schema, so nothing is
inferred and column order is the declared one; Spark then prunes columns and
pushes filters into the Parquet scan as usual.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from slotmart.schemas import TableSpec, spec
from slotmart.session import send_package


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str | TableSpec) -> DataFrame:
    """All rows of a table in declared column order and types."""
    send_package(spark)
    s = name if isinstance(name, TableSpec) else spec(name)
    return spark.read.schema(s.schema).parquet(table_path(root, s.name)).select(*s.names)


def read_db(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """A dict of DataFrames, one per named table."""
    return {n: read_table(spark, root, n) for n in names}
