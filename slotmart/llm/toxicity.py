"""Toxicity from two language models, one per class.

Word-pair counts of toxic and of ordinary example texts give two Kneser-Ney
models. Both fall back on the same continuation counts (in how many different
contexts a word occurs, over both classes), so an expression too rare to tell
the classes apart is equally likely under both. A text's evidence is the
difference of its two log-likelihoods per word; a logistic fit on examples kept
out of the counts turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.llm.labelled import fit_logistic, labelled_texts
from slotmart.llm.textbatch import MARKS, Words, distinct, slices, text_column, windows
from slotmart.session import send_package


#: Each word's log-likelihood ratio is drawn to 0 by so much. What is left out are topics and languages that are somewhat more common in one class.
NOISE = 2.0


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) by word and word pair.

    ``word`` and ``pair`` are sorted hashes. For a pair outside ``pair`` the
    ratio is that of the second word plus that of the back-off weights after
    the first. Unknown words have ratio 0.
    """

    word: np.ndarray
    word_ratio: np.ndarray
    backoff_ratio: np.ndarray
    pair: np.ndarray
    pair_ratio: np.ndarray
    weights: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """The mean log-likelihood ratio per word of every text; 0 without words."""
        words = Words(column, gaps=MARKS)
        at, known = _find(self.word, words.hashes)
        ratio = np.where(known, self.word_ratio[at], 0.0) if len(self.word) else np.zeros(len(at))
        if len(at) > 1 and len(self.word):
            inner = np.ones(len(at), bool)
            inner[words.first[:-1][np.diff(words.first) > 0]] = False
            inner = inner[1:]
            where, seen = _find(self.pair, windows(words.hashes, 2))
            step = ratio[1:] + np.where(known[:-1], self.backoff_ratio[at[:-1]], 0.0)
            if len(self.pair):
                step = np.where(seen, self.pair_ratio[where], step)
            ratio[1:] = np.where(inner, step, ratio[1:])
        ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - NOISE, 0)
        sums = np.concatenate(([0.0], np.cumsum(ratio)))
        return np.diff(sums[words.first]) / np.maximum(np.diff(words.first), 1)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) * self.weights[0] + self.weights[1], -30, 30)))


def _parts(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    return slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))


def _discounted(counts: np.ndarray, discount: float) -> np.ndarray:
    return np.maximum(counts - discount, 0.0)


def fit(texts: pa.Array, toxic: np.ndarray, share: float, discount: float = 3.0, min_pair: int = 60) -> ToxicityModel:
    """Count words and pairs on three quarters of the examples, calibrate on the rest.

    ``share`` is how often toxic texts occur among all labelled ones; the
    examples are weighted to it. Pairs seen under ``min_pair`` times are left to
    the back-off. Without examples of both classes every text scores ``share``.
    """
    n = len(texts)
    part = np.arange(n) % 4 == 3
    share = min(max(share, 1e-6), 1 - 1e-6)
    flat = np.array([0.0, np.log(share / (1 - share))])
    none = np.zeros(0)
    if min(np.sum(~part & (toxic == 1)), np.sum(~part & (toxic == 0)), np.sum(part & (toxic == 1)), np.sum(part & (toxic == 0))) < 1:
        return ToxicityModel(none.astype(np.uint64), none, none, none.astype(np.uint64), none, flat)

    # The driver holds all this at once: words are numbered, so that neither texts nor hashes stay, and what is used up is let go.
    word = distinct(np.concatenate([distinct(Words(b.column("text"), gaps=MARKS).hashes) for b in _parts(texts)]))
    every = (Words(b.column("text"), gaps=MARKS) for b in _parts(texts))
    at, sizes = zip(*((np.searchsorted(word, w.hashes).astype(np.int32), np.diff(w.first)) for w in every), strict=True)
    at, owner = np.concatenate(at), np.repeat(np.arange(n, dtype=np.int32), np.concatenate(sizes))
    use = ~part[owner]
    seen = np.bincount(at[use], minlength=len(word)) > 0
    second = np.flatnonzero((owner[1:] == owner[:-1]) & use[1:]).astype(np.int32) + np.int32(1)
    pairs = at[second - 1] * np.int64(len(word)) + at[second]
    pair = distinct(pairs)
    which = np.searchsorted(pair, pairs).astype(np.int32)
    del pairs
    left, right = (x.astype(np.int32) for x in np.divmod(pair, max(len(word), 1)))
    del pair

    # In how many contexts a word occurs, over both classes; one more for words not seen.
    contexts = np.bincount(right, minlength=len(word)) + 1.0
    shared = contexts / contexts.sum()
    # A class's word counts are contexts too, so a text that is copied a thousand times counts once.
    # The word before a pair is numbered from 1; 0 is a text's start.
    before = np.where(owner[second - 2] == owner[second], at[second - 2] + np.int32(1), np.int32(0))
    before[second < 2] = 0
    label = toxic[owner[second]] == 1
    del at, owner, use, second
    n_pair = []
    for mine in (~label, label):
        once = distinct(which[mine] * np.int64(len(word) + 1) + before[mine])
        n_pair.append(np.bincount(once // (len(word) + 1), minlength=len(left)).astype(np.int32))
    del before, label, which, mine, once
    counts = [np.bincount(right[n > 0], minlength=len(word)).astype(float) for n in n_pair]
    least = max(min(c.sum() for c in counts), 1)
    common = np.flatnonzero(n_pair[0] + n_pair[1] >= min_pair)
    pair = windows(np.stack((word[left[common]], word[right[common]]), axis=1).ravel(), 2)[::2]
    common, pair = common[np.argsort(pair)], np.sort(pair)
    of_word, of_pair, backoff = [], [], []
    for c in (0, 1):
        count = counts[c]
        total = count.sum()
        # The larger class is discounted in proportion, so that equal rates stay equal.
        cut = discount * max(total / least, 1)
        kept = _discounted(count, cut)
        p = (kept + (total - kept.sum()) * shared) / max(total, 1)
        after = np.bincount(left, n_pair[c], len(word))
        kept = _discounted(n_pair[c], cut)
        spare = np.where(after > 0, (after - np.bincount(left, kept, len(word))) / np.maximum(after, 1), 1.0)
        of_word.append(np.log(p))
        backoff.append(np.log(spare))
        a, b = left[common], right[common]
        of_pair.append(np.log(kept[common] / np.maximum(after[a], 1) + spare[a] * p[b]))
        del kept
    model = ToxicityModel(
        word[seen], (of_word[1] - of_word[0])[seen], (backoff[1] - backoff[0])[seen], pair, of_pair[1] - of_pair[0], flat
    )
    y = toxic[part]
    weight = np.where(y == 1, share / np.mean(y), (1 - share) / np.mean(1 - y))
    evidence = np.concatenate([model.evidence(b.column("text")) for b in _parts(texts.filter(pa.array(part)))])
    model.weights = fit_logistic(evidence[:, None], y, weight)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class."""
    texts, y = labelled_texts(docs, labels, key, text, label, per_class)
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return fit(texts, y, share or 0.0)


def toxicity_column(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """The model's score as a function of a text column."""
    send_package(spark)
    shared = spark.sparkContext.broadcast(model)
    return text_column(lambda column: pa.array(shared.value.score(column)), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Key, score (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``.

    NULL and empty texts carry no evidence and get the score of evidence 0.
    Repeated rows each get their row, other columns are ignored.
    """
    score = toxicity_column(docs.sparkSession, model)(F.col(text))
    scored = docs.select(F.col(key), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
