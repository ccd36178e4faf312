"""Loading tables under their declared rules.

Rules are tried in a fixed order per row: NOT_NULL, ENUM, CAPACITY,
FOREIGN_KEY, UNIQUE; within a rule, columns go in table order, and a row is
reported once, with its first failed rule. Tables load parents first, and a
foreign key must point at an *accepted* parent row, so a rejection cascades to
the children. A unique value belongs to the lowest accepted key that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.functions.text import canonical_enum, enum_ok, fold_text, over_capacity
from slotmart.operators.quality import (
    CAPACITY,
    ENUM,
    FOREIGN_KEY,
    NOT_NULL,
    UNIQUE,
    first_failure,
)
from slotmart.schemas import Capacity, TableSpec


@dataclass(frozen=True)
class LoadRules:
    """The rules one load applies to one table."""

    spec: TableSpec
    not_null: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    capacity: dict[str, Capacity] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)
    unique: str | None = None
    unique_text: bool = True
    distinct_rows: bool = False

    def in_table_order(self, cols) -> list[str]:
        return [c for c in self.spec.names if c in cols]


def row_failures(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Adds ``_fail`` (Rule, ColumnName) for the row-level rules."""
    tests = []
    for c in rules.in_table_order(rules.not_null):
        tests.append((NOT_NULL, c, F.col(c).isNull()))
    for c in rules.in_table_order(rules.enums):
        tests.append((ENUM, c, ~enum_ok(F.col(c), rules.enums[c])))
    for c in rules.in_table_order(rules.capacity):
        tests.append((CAPACITY, c, over_capacity(F.col(c), rules.capacity[c])))
    return df.withColumn("_fail", first_failure(tests))


def foreign_key_failures(
    df: DataFrame, rules: LoadRules, accepted: dict[str, DataFrame], specs: dict[str, TableSpec]
) -> DataFrame:
    """Sets ``_fail`` to FOREIGN_KEY for rows whose key has no accepted parent."""
    tests = []
    for c in rules.in_table_order(rules.foreign_keys):
        parent = specs[rules.foreign_keys[c]]
        hit = f"_hit_{c}"
        keys = (
            accepted[parent.name]
            .select(F.col(parent.key).alias(c))
            .distinct()
            .withColumn(hit, F.lit(True))
        )
        df = df.join(keys, [c], "left")
        tests.append((FOREIGN_KEY, c, F.col(c).isNotNull() & F.col(hit).isNull()))
    fk = first_failure(tests)
    return df.withColumn("_fail", F.coalesce(F.col("_fail"), fk)).drop(
        *[f"_hit_{c}" for c in rules.foreign_keys]
    )


def unique_failures(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Sets ``_fail`` to UNIQUE for survivors whose value a lower survivor holds."""
    if not rules.unique:
        return df
    key = rules.spec.key
    col = F.col(rules.unique)
    df = df.withColumn("_cmp", fold_text(col) if rules.unique_text else col)
    keepers = (
        df.where(F.col("_fail").isNull() & F.col("_cmp").isNotNull())
        .groupBy("_cmp")
        .agg(F.min(key).alias("_keeper"))
    )
    clash = F.col("_fail").isNull() & F.col("_keeper").isNotNull() & (F.col(key) != F.col("_keeper"))
    return (
        df.join(keepers, ["_cmp"], "left")
        .withColumn(
            "_fail",
            F.when(
                clash,
                F.struct(F.lit(UNIQUE).alias("Rule"), F.lit(rules.unique).alias("ColumnName")),
            ).otherwise(F.col("_fail")),
        )
        .drop("_cmp", "_keeper")
    )


def decide_rows(
    df: DataFrame,
    rules: LoadRules,
    accepted: dict[str, DataFrame],
    specs: dict[str, TableSpec],
) -> DataFrame:
    """Every input row with ``_fail`` set to its first failed rule, or NULL."""
    if rules.distinct_rows:
        df = df.dropDuplicates([rules.spec.key])
    df = row_failures(df, rules)
    df = foreign_key_failures(df, rules, accepted, specs)
    return unique_failures(df, rules)


def accepted_rows(decided: DataFrame, rules: LoadRules) -> DataFrame:
    """Accepted rows as stored, except enum values in their declared spelling."""
    out = []
    for c in rules.spec.names:
        if c in rules.enums:
            out.append(canonical_enum(F.col(c), rules.enums[c]).alias(c))
        else:
            out.append(F.col(c))
    return decided.where(F.col("_fail").isNull()).select(*out)


def rejected_rows(decided: DataFrame, rules: LoadRules) -> DataFrame:
    """(TableName, RowKey, Rule, ColumnName) for the rejected rows."""
    return decided.where(F.col("_fail").isNotNull()).select(
        F.lit(rules.spec.name).alias("TableName"),
        F.col(rules.spec.key).cast("long").alias("RowKey"),
        F.col("_fail.Rule").alias("Rule"),
        F.col("_fail.ColumnName").alias("ColumnName"),
    )
