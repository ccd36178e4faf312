"""Running totals inside groups without putting a hot group in one task.

A window partitioned by the group alone would send a hot group to one task.
Instead rows are range-partitioned on (group, order), so a hot group spans
several partitions; each partition sums its own rows in order (a window
partitioned by partition id and group), and each (partition, group) piece is
shifted by the totals of the same group in earlier partitions. That offsets
table holds one row per (partition, group) piece and is aggregated per group,
at most one row per partition for any group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmart.operators.keys import stable


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of the group up to and
    including this one, in ``order`` (a total order). NULL values count as 0;
    rows with a NULL group column get NULL."""
    keys = [*group, *order]
    has_group = F.lit(True)
    for g in group:
        has_group = has_group & F.col(g).isNotNull()
    keyed = stable(
        df.where(has_group)
        .repartitionByRange(*keys)
        .withColumn("_pid", F.spark_partition_id())
    )
    local_w = (
        Window.partitionBy("_pid", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.withColumn("_local", F.sum(F.coalesce(F.col(value), F.lit(0))).over(local_w))
    pieces = keyed.groupBy("_pid", *group).agg(
        F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_piece")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.select(
        "_pid", *group, F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_off")
    )
    summed = (
        local.join(offsets, ["_pid", *group])
        .withColumn(name, F.col("_local") + F.col("_off"))
        .drop("_pid", "_local", "_off")
    )
    nulls = df.where(~has_group).withColumn(name, F.lit(None).cast(summed.schema[name].dataType))
    return summed.unionByName(nulls)
