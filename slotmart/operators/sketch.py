"""Heavy hitters in bounded memory: a mergeable Misra-Gries summary.

Each task keeps at most ``k`` weighted counters. After each Arrow batch is
folded in, if more than ``k`` items are held, the (k+1)-th largest count is
subtracted from every counter and the non-positive ones are dropped. Counts
only ever underestimate, by at most (weight seen) / (k + 1). Task summaries are
added together with one small aggregate (at most ``k`` rows per task), whose
error is bounded by the total weight over (k + 1).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise(item: str, weight: str, k: int):
    def run(batches):
        items = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        total = 0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            ids = rb.column(item).to_numpy(zero_copy_only=False).astype(np.int64)
            ws = rb.column(weight).to_numpy(zero_copy_only=False).astype(np.int64)
            total += int(ws.sum())
            both_i = np.concatenate([items, ids])
            both_w = np.concatenate([counts, ws])
            uniq, inv = np.unique(both_i, return_inverse=True)
            summed = np.bincount(inv, weights=both_w).astype(np.int64)
            if len(uniq) > k:
                cut = np.partition(summed, len(summed) - k - 1)[len(summed) - k - 1]
                summed = summed - cut
                keep = summed > 0
                uniq, summed = uniq[keep], summed[keep]
            items, counts = uniq, summed
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(items) + [None], pa.int64()),
                pa.array(list(counts) + [total], pa.int64()),
            ],
            names=[item, "_count"],
        )

    return run


def heavy_hitters(
    df: DataFrame,
    item: str,
    weight: str,
    min_share: float,
    k: int = 10000,
) -> DataFrame:
    """Items whose estimated share of the total weight is at least ``min_share``.

    ``df`` has a non-NULL integer ``item`` and a positive integer ``weight``.
    Returns (item, Share) where Share is the estimated count over the exact
    total. An item's estimate is low by at most total / (k + 1).
    """
    schema = T.StructType(
        [T.StructField(item, T.LongType()), T.StructField("_count", T.LongType())]
    )
    summaries = df.select(item, weight).mapInArrow(_summarise(item, weight, k), schema)
    merged = summaries.groupBy(item).agg(F.sum("_count").alias("_count"))
    # The total is exactly one row, so broadcasting it is safe.
    totals = merged.where(F.col(item).isNull()).select(
        F.lit(0).alias("_j"), F.col("_count").alias("_total")
    )
    counts = merged.where(F.col(item).isNotNull()).withColumn("_j", F.lit(0))
    return (
        counts.join(F.broadcast(totals), "_j")
        .select(item, (F.col("_count") / F.col("_total")).alias("Share"))
        .where(F.col("Share") >= F.lit(min_share))
    )
