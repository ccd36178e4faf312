"""Keyed updates: new versions of a table with some rows changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_update(
    table: DataFrame,
    changes: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Set ``columns`` on every table row whose key has a change row.

    ``changes`` holds at most one row per key. Matched rows take the new
    values even when they are NULL; unmatched rows keep theirs; no row is
    added. Column order of ``table`` is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ch = changes.select(
        *keys,
        F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"_new_{c}") for c in columns],
    )
    joined = table.join(ch, keys, "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(
                F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(
                    table.schema[c].dataType
                ).alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def flag_referenced(
    table: DataFrame,
    key: str,
    references: DataFrame,
    ref_col: str,
    flag: str,
) -> DataFrame:
    """Set boolean ``flag`` to true on rows whose ``key`` some reference names.

    References are reduced to distinct non-NULL values first (map-side), so the
    join sees one row per referenced key however often it is named.
    """
    hits = (
        references.where(F.col(ref_col).isNotNull())
        .select(F.col(ref_col).alias(key))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return keyed_update(table, hits, key, [flag])


def flag_known(df: DataFrame, keys: DataFrame, col: str, key: str, name: str) -> DataFrame:
    """Adds boolean ``name``: whether ``col`` names an existing ``key`` of ``keys``.

    The parent keys are reduced to distinct values first, so the left join
    keeps exactly the rows of ``df``; a NULL ``col`` is never known.
    """
    known = keys.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
    return df.join(known.withColumn(name, F.lit(True)), [col], "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before``, with ``Change``: INSERT or UPDATE.

    Both are versions of one table with the same columns and one row per key;
    ``after`` lost no row. NULL equals NULL, so a row that changed and ended with
    its first values is not listed.
    """
    own = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*own).alias("_before"))
    change = F.when(F.col("_before").isNull(), F.lit("INSERT")).when(
        ~F.struct(*own).eqNullSafe(F.col("_before")), F.lit("UPDATE")
    )
    return (
        after.join(old, key, "left")
        .select(*after.columns, change.alias("Change"))
        .where(F.col("Change").isNotNull())
    )


def put_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The table with ``rows`` put in: they replace rows of the same key, others are added.

    The keys are looked up part by part, never gathered: callers do this again and again.
    """
    kept = table.join(rows.select(key).hint("shuffle_hash"), key, "left_anti")
    return kept.select(*table.columns).unionByName(rows.select(*table.columns))
