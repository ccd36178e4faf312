"""Draw documents that resemble a target set, by importance resampling.

Words and pairs of neighbouring words are counted in hashed buckets, once for
the corpus and once for the target. A bucket's gain is the logarithm of how much
more common it is in the target; a document's weight is the mean gain of its
features. Gumbel noise is added to the weights, so that taking the highest
scores is a weighted draw without replacement.

The features are made with Arrow's kernels. Words are turned into dictionary
indices, pairs are two neighbouring indices, and only distinct words and pairs
are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.llm.textbatch import slices
from slotmart.operators.keys import number_rows, stable
from slotmart.session import send_package

# Everything in ASCII but digits and lower-case letters.
GAPS = r"[\x00-/:-`{-\x7f]+"


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, the bucket of every feature, and the text that it is in."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), GAPS)
    owner, words = pc.list_parent_indices(parts), pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(words), 0)  # a text may start and end with a gap
    owner, words = owner.filter(real).to_numpy().astype(np.int64), words.filter(real).dictionary_encode()
    at = words.indices.to_numpy().astype(np.int64)
    names = [w.encode() for w in words.dictionary.to_pylist()]
    sums = [zlib.crc32(w) for w in names]
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, which = np.unique(at[inside] * len(names) + at[inside + 1], return_inverse=True)
    after = [b" " + w for w in names]
    first, second = np.divmod(pairs, max(len(names), 1))
    joined = [zlib.crc32(after[b], sums[a]) for a, b in zip(first.tolist(), second.tolist(), strict=True)]
    bucket = np.concatenate((np.array(sums, np.int64)[at], np.array(joined, np.int64)[which])) % buckets
    return np.bincount(owner, minlength=len(texts)), bucket, np.concatenate((owner, owner[inside]))


def count_features(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row a bucket at most."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(features(batch.column("text"), buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select(F.col(text).alias("text")).mapInArrow(task, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likelier those that resemble ``target``.

    For every row of ``docs``: ``key``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn rows from 1, highest score first, and is
    NULL for all others. Equal scores go by ascending key, NULL last. The noise
    depends on ``seed`` and the key alone, so a draw can be repeated. NULL and
    empty texts have no features and weight 0. Repeated rows each get their row;
    other columns are ignored.
    """
    spark = docs.sparkSession
    send_package(spark)
    own, its = count_features(docs, text, buckets), count_features(target, text, buckets)
    size, its_size = int(own.sum()) + buckets, int(its.sum()) + buckets
    gain = np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * its_size))) for s, t in zip(own.tolist(), its.tolist(), strict=True)])
    gains = spark.sparkContext.broadcast(pa.array(gain))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, bucket, owner = features(batch.column("text"), buckets)
            n = np.bincount(owner, minlength=batch.num_rows)
            order = np.argsort(owner, kind="stable")
            found = gains.value.take(pa.array(bucket[order])).to_numpy()
            weight = np.zeros(batch.num_rows, np.int64)
            if len(found):
                weight[n > 0] = np.add.reduceat(found, (np.cumsum(n) - n)[n > 0]) // n[n > 0]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, (n_words, n, weight))], names=["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = rows.mapInArrow(task, f"key {kind}, n_words long, n_features long, weight long")
    scored = stable(scored.withColumn("score", (F.col("weight") + noise).cast("long")))
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = number_rows(long_enough, [F.desc("score"), F.asc_nulls_last("key"), F.col("weight"), F.col("n_features")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
