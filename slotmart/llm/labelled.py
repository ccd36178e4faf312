"""Labelled examples for the text classifiers, and a one-dimensional calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and their 0/1 labels, at most ``per_class`` of each label.

    Which rows are taken depends on a hash of the key only. Keys that carry both
    labels, NULL keys and NULL labels are left out. Only keys are sorted; the
    texts are then fetched by a join with at most twice ``per_class`` keys.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most")
        .select("key", F.col("label").cast("int").alias("label"))
    )
    order = F.xxhash64(F.col("key"), F.lit(1))
    chosen = [known.where(F.col("label") == y).orderBy(order, "key").limit(per_class) for y in (0, 1)]
    keys = F.broadcast(chosen[0].unionByName(chosen[1]))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(keys, "key").dropDuplicates(["key"])
    table = found.select("key", "text", "label").orderBy("key").toArrow()
    if not table.num_rows:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    texts, y = table.column("text").combine_chunks().cast(pa.string()), table.column("label").to_numpy().astype(np.int64)
    del table
    pa.default_memory_pool().release_unused()
    return texts, y


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression on the columns of x, the last one for the constant.

    Columns are fitted in units of their own size, so ``ridge`` and the longest
    step mean the same for large and for tiny values.
    """
    unit = np.append(np.sqrt(np.mean(x**2, axis=0)), 1.0)
    unit[unit == 0] = 1.0
    x = np.column_stack((x, np.ones(len(y)))) / unit
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, grad), -20, 20)
    return w / unit
