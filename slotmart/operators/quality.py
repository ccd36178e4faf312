"""Data-quality checks: the declared rules that Parquet tables do not enforce.

Each check returns the offending rows, one per (table, row, column). Checks
over several columns of one table scan the table once: the failing column
names are collected into an array per row and exploded, instead of one scan
per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmart.functions.text import enum_ok, fold_text, over_capacity, text_size
from slotmart.schemas import Capacity

NOT_NULL = "NOT_NULL"
PRIMARY_KEY = "PRIMARY_KEY"
UNIQUE = "UNIQUE"
FOREIGN_KEY = "FOREIGN_KEY"
ENUM = "ENUM"
RANGE = "RANGE"
CAPACITY = "CAPACITY"
OVERFLOW = "OVERFLOW"


def _failing_columns(df: DataFrame, key: str, table: str, tests: Sequence[tuple[str, Column]]):
    """(TableName, RowKey, ColumnName) for each row and each failing test."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in tests])
    return (
        df.select(F.col(key).cast("long").alias("RowKey"), names.alias("_bad"))
        .select(
            F.lit(table).alias("TableName"),
            "RowKey",
            F.explode(F.filter("_bad", lambda x: x.isNotNull())).alias("ColumnName"),
        )
    )


def check_not_null(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows holding NULL in a declared NOT NULL column."""
    return _failing_columns(df, key, table, [(c, F.col(c).isNull()) for c in columns])


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    ``Identical`` tells copies of one row from conflicting rows. Keys are first
    counted with map-side combine; only the rows of repeated or NULL keys are
    then compared, so a table with unique keys costs one aggregate.
    """
    counts = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("Rows"))
        .where((F.col("Rows") > 1) | F.col(key).isNull())
    )
    suspect_keys = counts.select(F.col(key).alias("_sk"))
    suspects = df.join(suspect_keys, df[key].eqNullSafe(suspect_keys["_sk"]), "left_semi")
    variants = suspects.groupBy(F.col(key).alias("_vk")).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("_variants")
    )
    return counts.join(variants, counts[key].eqNullSafe(variants["_vk"]), "left").select(
        F.lit(table).alias("TableName"),
        F.col(key).cast("long").alias("RowKey"),
        "Rows",
        (F.coalesce(F.col("_variants"), F.lit(1)) <= 1).alias("Identical"),
    )


def unique_clashes(
    df: DataFrame,
    table: str,
    key: str,
    column: str,
    text: bool,
) -> DataFrame:
    """Rows whose value clashes with that of a row with a lower key.

    Text compares after case and accent folding. NULLs never clash. The row
    with the lowest key in each group of equal values keeps it.
    """
    cmp = fold_text(F.col(column)) if text else F.col(column)
    vals = df.select(F.col(key).alias("_k"), F.col(column).alias("_v"), cmp.alias("_cmp")).where(
        F.col("_cmp").isNotNull()
    )
    keeper = vals.groupBy("_cmp").agg(F.min("_k").alias("KeptBy"))
    return (
        vals.join(keeper, "_cmp")
        .where(F.col("_k") != F.col("KeptBy"))
        .select(
            F.lit(table).alias("TableName"),
            F.col("_k").cast("long").alias("RowKey"),
            F.lit(column).alias("ColumnName"),
            F.col("_v").cast("string").alias("Value"),
            F.col("KeptBy").cast("long"),
        )
    )


def orphans(
    child: DataFrame,
    table: str,
    key: str,
    column: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key.

    Parents may repeat: each task only asks whether a key is there.
    """
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (
        child.select(key, column)
        .where(F.col(column).isNotNull())
        .join(parents, [column], "left_anti")
        .select(
            F.lit(table).alias("TableName"),
            F.col(key).cast("long").alias("RowKey"),
            F.lit(column).alias("ColumnName"),
            F.col(column).cast("string").alias("Value"),
        )
    )


def enum_violations(
    df: DataFrame, table: str, key: str, enums: Iterable[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Values outside an allowed list, compared ignoring case only; NULL passes."""
    pairs = F.array(
        *[
            F.when(~enum_ok(F.col(c), allowed), F.struct(F.lit(c).alias("n"), F.col(c).alias("v")))
            for c, allowed in enums
        ]
    )
    return (
        df.select(F.col(key).cast("long").alias("RowKey"), pairs.alias("_p"))
        .select("RowKey", F.explode(F.filter("_p", lambda x: x.isNotNull())).alias("_x"))
        .select(
            F.lit(table).alias("TableName"),
            "RowKey",
            F.col("_x.n").alias("ColumnName"),
            F.col("_x.v").alias("Value"),
        )
    )


def capacity_violations(
    df: DataFrame, table: str, key: str, caps: Iterable[tuple[str, Capacity]]
) -> DataFrame:
    """Text values longer than their declared size, with size and limit."""
    caps = list(caps)
    pairs = F.array(
        *[
            F.when(
                over_capacity(F.col(c), cap),
                F.struct(
                    F.lit(c).alias("n"),
                    text_size(F.col(c), cap).alias("s"),
                    F.lit(cap.limit).cast("long").alias("l"),
                ),
            )
            for c, cap in caps
        ]
    )
    return (
        df.select(F.col(key).cast("long").alias("RowKey"), pairs.alias("_p"))
        .select("RowKey", F.explode(F.filter("_p", lambda x: x.isNotNull())).alias("_x"))
        .select(
            F.lit(table).alias("TableName"),
            "RowKey",
            F.col("_x.n").alias("ColumnName"),
            F.col("_x.s").alias("Size"),
            F.col("_x.l").alias("Limit"),
        )
    )


def first_failure(tests: Sequence[tuple[str, str, Column]]) -> Column:
    """Struct (Rule, ColumnName) of the first test that holds, else NULL."""
    return F.coalesce(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("Rule"), F.lit(col).alias("ColumnName")))
            for rule, col, cond in tests
        ],
        F.lit(None).cast("struct<Rule:string,ColumnName:string>"),
    )
