import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / f"stage-{len(left)}")
        stage(spark, docs, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        docs = kept
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > left[0] // 2
    assert left[3] < left[2]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == left[-1]


def test_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < corpus_pipeline.run(spark, folder).count() < n


def test_near_copies_with_repeated_and_missing_ids(spark):
    # Made-up texts; the second of each pair is a near copy of the first.
    one, two, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("a", "b", "c"))
    rows = [(1, one), (2, one + " end"), (2, other), (None, two), (None, two + " end"), (None, one), (3, None), (4, ""), (5, "x"), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 6 and {(1, one), (2, other), (3, None), (4, ""), (5, "x")} < set(kept)
    assert set(kept) & {(None, two), (None, two + " end")}
