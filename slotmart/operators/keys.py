"""Ordered numbering without a single-partition window.

``row_number()`` over a window with no partition runs in one task, and
``monotonically_increasing_id()`` alone depends on partitioning. Instead:

1. range-partition the rows on the ordering columns (balanced by sampling,
   so a hot value of the first ordering column is split by the later ones),
   sort each partition, and record each row's partition and position;
2. checkpoint that, so partition and position are fixed from then on;
3. count rows per partition (at most ``spark.sql.shuffle.partitions`` rows),
   turn the counts into offsets and broadcast them back (size bounded by the
   number of partitions, not by the data).

The number of a row is ``start + offset(partition) + position + 1``. The same
trick gives a rank inside groups: number by (group, order) and subtract the
group's first number, an aggregate with map-side combine plus a join that
adaptive execution splits when one group is hot.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmart.sources.store import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the checkpoint folder and cut its lineage.

    Used where later steps read the same rows more than once and must see the
    same values (partition ids, positions, decisions). Writing a table runs the
    plan once, where ``checkpoint()`` computes it twice unless cached, and the
    files survive lost executors, unlike a local checkpoint.
    """
    path = f"{checkpoint_root(df.sparkSession)}/slotmart-stable/{uuid.uuid4().hex}"
    df.write.parquet(path)
    # With the schema given, no job has to look for it in the files.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_range(df: DataFrame, order: Sequence[str | Column], ranges: int | None = None) -> DataFrame:
    """Rows partitioned by ranges of ``order``.

    Usually Spark chooses how many, and adaptive execution may merge adjacent
    ranges of small inputs, which keeps them contiguous and in order. To find
    the ranges Spark fetches up to 300 rows for each planned one, so a job that
    orders many small inputs one after another says how many ``ranges`` each needs.
    """
    return df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row) for the numbers to be
    deterministic. Returns a checkpointed DataFrame. For ``ranges`` see
    ``by_range``.
    """
    exprs = _order_exprs(order)
    ranged = (
        by_range(df, exprs, ranges)
        .sortWithinPartitions(*exprs)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.spark_partition_id().cast("long") * F.lit(1 << _POS_BITS),
        )
    )
    ranged = stable(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window without partition is fine at this size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_pid", "_pos", "_off")
    )


def number_accepted(
    decided: DataFrame,
    order: Sequence[str | Column],
    starts: dict[str, int | Column],
    ranges: int | None = None,
) -> DataFrame:
    """Number the ``Accepted`` rows in ``order``; the others get NULL.

    ``starts`` names the new columns, with the last number given out before for
    each. Rows are numbered where they are, not joined to their numbers, so the
    result can be read several times at the cost of reading a table.
    """
    seq = number_rows(decided.where("Accepted"), order, "_n", ranges=ranges)
    numbers = [(F.col("_n") + (s if isinstance(s, Column) else F.lit(s))).cast("long").alias(k) for k, s in starts.items()]
    nulls = [F.lit(None).cast("long").alias(k) for k in starts]
    return seq.select(*decided.columns, *numbers).unionByName(decided.where("NOT Accepted").select("*", *nulls))


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Add ``name`` = 1-based rank of each row inside its group, in ``order``.

    Rows whose group columns hold NULL get no rank (NULL): no equality holds
    for them. The hot-group case is handled by range partitioning, not by a
    window partitioned by the group.
    """
    has_key = F.lit(True)
    for g in group:
        has_key = has_key & F.col(g).isNotNull()
    keyed = df.where(has_key)
    nulls = df.where(~has_key).withColumn(name, F.lit(None).cast("long"))
    seq = number_rows(keyed, [*group, *order], "_seq")
    firsts = seq.groupBy(*group).agg(F.min("_seq").alias("_first"))
    ranked = (
        seq.join(firsts, list(group))
        .withColumn(name, F.col("_seq") - F.col("_first") + F.lit(1))
        .drop("_seq", "_first")
    )
    return ranked.unionByName(nulls.select(*ranked.columns))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key of a table, 0 when empty: the base for new keys.

    A single number is fetched to the driver.
    """
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0
