import os

import numpy as np
from pyspark.sql import functions as F

from slotmart.llm import quality, toxicity
from slotmart.llm.labelled import fit_logistic


def _auc(rows, label):
    ranked = sorted(rows, key=lambda r: r.score)
    ones = [i for i, r in enumerate(ranked) if r[label]]
    return (sum(ones) - len(ones) * (len(ones) - 1) / 2) / len(ones) / (len(ranked) - len(ones))


def _held_out(spark, module, score, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    away = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = module.train(docs, labels.where(~away))
    return model, score(docs, model).join(labels.where(away), "doc_id").collect()


def test_toxicity(spark):
    model, rows = _held_out(spark, toxicity, toxicity.score_toxicity, "toxic")
    assert _auc(rows, "toxic") > 0.95
    assert sum(r.predicted for r in rows if not r.toxic) < 0.02 * len(rows)
    assert sum(r.predicted for r in rows if r.toxic) > 0.8 * sum(r.toxic for r in rows)
    _odd(spark, toxicity, toxicity.score_toxicity, model, "toxic")


def test_calibration_of_tiny_evidence():
    # A few telling words in long texts: far less than 1 a word, but it tells the classes apart.
    y = np.repeat([0, 1], [900, 100])
    x = np.where(y == 1, np.linspace(0.001, 0.01, 1000), 0.0)
    for unit in (1, 1000):
        slope, constant = fit_logistic(x[:, None] * unit, y, np.ones(1000))
        p = 1 / (1 + np.exp(-(x * unit * slope + constant)))
        assert p[y == 1].min() > 0.5 and p[y == 0].max() < 0.05


def test_quality(spark):
    model, rows = _held_out(spark, quality, quality.score_quality, "quality")
    assert _auc(rows, "quality") > 0.97
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)
    _odd(spark, quality, quality.score_quality, model, "quality")


def _odd(spark, module, score, model, label):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.1), (None, "word " * 50_000, 0.2), (4, "Ü", 0.3)], "doc_id long, text string, score double")
    got = score(docs, model).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert got[0].score == got[1].score
    assert score(docs.limit(0), model).count() == 0
    bare = module.train(docs, spark.createDataFrame([(1, 0), (4, None)], f"doc_id long, {label} int"))
    assert {r.predicted for r in score(docs, bare).collect()} == {0}
