"""From raw documents to token ids for training.

Each stage reads what the one before kept, written as Parquet, so a run that
loses executors recomputes one stage at most. The stages drop toxic documents,
drop poor ones, keep one of each group of near copies, drop those that hold
benchmark items, and encode the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.llm import decontamination, pieces, quality, similarity_join, toxicity
from slotmart.sources.store import new_run_folder
from slotmart.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.3 for toxicity."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity_column(spark, model)(F.col("text")) < 0.3)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score 0.5 or more for quality."""
    model = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.quality_column(spark, model)(F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; rows that repeat id and text stay once.

    Ids can repeat or be NULL, so rows are told apart by id and text. NULL comes after all ids.
    """
    own = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("/"), F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit("")))
    rows = docs.withColumn("row", own)
    groups = similarity_join.similar_documents(rows, key="row").select("row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    for leaks, _ in decontamination.leak_columns(spark.read.parquet(table_path(sf_dir, "benchmark"))):
        docs = docs.where(F.size(leaks(F.col("text"))) == 0)
    return docs


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the text's piece ids and their number."""
    coded = pieces.encode_pieces(docs, pieces.vocabulary())
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the last one's rows, read back."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_run_folder(spark, "corpus-" + name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
