"""Text quality from supervised subword embeddings.

Every word and every short run of characters is hashed to a row of an embedding
table. A text is the mean of its rows; a softmax over two classes reads it.
Table and softmax are learned together by stochastic gradient descent. After
training, a row only matters through its effect on the difference of the two
outputs, so scoring looks up one number per feature.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.llm.labelled import labelled_texts
from slotmart.llm.textbatch import SPACE, Words, text_column
from slotmart.session import send_package

GRAMS = (2, 3, 4)
#: Each mean also counts so many features without effect, which draws very short texts to the classes' usual shares.
SPARE = 100


def features(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Buckets of the words and of the character runs of all texts.

    Returns the word buckets, where each text's words start, and for each run
    length the bucket of the run that starts at each byte.
    """
    words = Words(column, lower=False)
    plain = np.where(SPACE[words.data], 32, words.data).astype(np.uint32)
    runs = []
    for n in GRAMS:
        h = np.full(max(len(plain) - n + 1, 0), n, np.uint32)
        for k in range(n):
            h = h * np.uint32(0x01000193) + plain[k : len(plain) - n + 1 + k]
        h *= np.uint32(0x9E3779B1)
        runs.append((h >> np.uint32(32 - bits)).astype(np.int32))
    of_word = (words.hashes >> np.uint64(64 - bits)).astype(np.int32)
    # A word straight after itself is a feature of its own, whatever the word.
    of_word[1:][words.hashes[1:] == words.hashes[:-1]] = 0
    return of_word, words, runs


@dataclass
class QualityModel:
    """``effect``: what each bucket adds to the log-odds of class 1; ``bias``: the rest."""

    effect: np.ndarray
    bias: float
    bits: int

    def score(self, column: pa.Array) -> np.ndarray:
        of_word, words, runs = features(column, self.bits)
        n = np.diff(words.first)
        total = np.diff(np.concatenate(([0.0], np.cumsum(self.effect[of_word], dtype=np.float64)))[words.first])
        for size, run in zip(GRAMS, runs, strict=True):
            sums = np.concatenate(([0.0], np.cumsum(self.effect[run], dtype=np.float64)))
            count = np.maximum(np.diff(words.rows) - size + 1, 0)
            start = np.minimum(words.rows[:-1], len(run))
            total += sums[start + count] - sums[start]
            n = n + count
        return 1 / (1 + np.exp(-np.clip(total / (n + SPARE) + self.bias, -30, 30)))


def fit(texts: pa.Array, good: np.ndarray, share: float, bits: int = 17, dim: int = 8, epochs: int = 6, rate: float = 1.0, seed: int = 5) -> QualityModel:
    """Learn from example texts; ``share`` is how often class 1 occurs among all labelled ones.

    Classes are weighted to that share. Without examples of both classes every
    text scores ``share``.
    """
    share = min(max(share, 1e-6), 1 - 1e-6)
    size = 1 << bits
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))), bits)
    # All texts' buckets and shares lie in two long buffers; thousands of small arrays would leave the driver's memory in pieces.
    buckets, shares, ends = bytearray(), bytearray(), [0]
    for i in range(len(texts)):
        of_word, _, runs = features(texts.slice(i, 1), bits)
        bucket, count = np.unique(np.concatenate((of_word, *runs)), return_counts=True)
        buckets += bucket.astype(np.int32).tobytes()
        shares += (count / (count.sum() + SPARE)).astype(np.float32).tobytes()
        ends.append(ends[-1] + len(bucket))
    buckets, shares = np.frombuffer(buckets, np.int32), np.frombuffer(shares, np.float32)
    bags = [(buckets[a:b], shares[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (size, dim)).astype(np.float32)
    out = np.zeros((dim, 2), np.float32)
    bias = np.array([np.log(1 - share), np.log(share)], np.float32)
    weight = ((1 - share) / np.mean(good == 0), share / np.mean(good == 1))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            bucket, part = bags[i]
            mean = part @ table[bucket] if len(bucket) else np.zeros(dim, np.float32)
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[good[i]] -= 1
            step = np.float32(rate * (1 - done / steps) * weight[good[i]]) * p
            back = out @ step
            out -= np.outer(mean, step)
                # A bucket's share of a text is tiny; its step is scaled up to the text's length.
            table[bucket] -= np.outer(part * np.float32(np.sqrt(len(bucket))), back)
            done += 1
    return QualityModel((table @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]), bits)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class."""
    texts, y = labelled_texts(docs, labels, key, text, label, per_class)
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return fit(texts, y, share or 0.0)


def quality_column(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """The model's score as a function of a text column."""
    send_package(spark)
    shared = spark.sparkContext.broadcast(model)
    return text_column(lambda column: pa.array(shared.value.score(column)), "double")


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Key, score (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``.

    NULL and empty texts have no features and get the score of the bias alone.
    Repeated rows each get their row, other columns are ignored.
    """
    score = quality_column(docs.sparkSession, model)(F.col(text))
    scored = docs.select(F.col(key), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
