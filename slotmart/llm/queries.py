"""The corpus operators applied to whole tables in one folder.

Every function takes ``(spark, root)``, where ``root`` holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.llm import decontamination, importance, lexical_search, licences, line_rules, mixing_lm, packing, pieces, quality, similarity_join, token_files, toxicity, warc
from slotmart.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to seekable archives and list the records read back from them."""
    index = warc.write_archives(_read(spark, root, "pages"))
    return warc.read_records(index, payloads=False).drop("payload")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    coded = pieces.encode_pieces(_read(spark, root, "documents"), pieces.vocabulary())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs, away = _read(spark, root, "documents"), _held_out(7, 2)
    scored = mixing_lm.score_split(docs, F.coalesce(~away, F.lit(True)))
    return scored.withColumn("held_out", away)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of the line rules for every document."""
    return line_rules.clean_lines(_read(spark, root, "documents")).drop("cleaned")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies."""
    return similarity_join.similar_documents(_read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels of two thirds of them."""
    docs, away = _read(spark, root, "documents"), _held_out(3, 1)
    model = quality.train(docs, _read(spark, root, "labels").where(~away))
    return quality.score_quality(docs, model).select("doc_id", away.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of three quarters of them."""
    docs, away = _read(spark, root, "documents"), _held_out(4, 2)
    model = toxicity.train(docs, _read(spark, root, "labels").where(~away))
    return toxicity.score_toxicity(docs, model).select("doc_id", away.alias("held_out"), "score", "predicted")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what they hold, read back."""
    folder = token_files.write_tokens(_read(spark, root, "documents"), _byte_vocabulary())
    return token_files.read_tokens(spark, folder).withColumnRenamed("key", "doc_id")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents."""
    return licences.find_licences(_read(spark, root, "documents"))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.search_texts(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark."""
    return importance.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    cut = packing.cut_documents(_read(spark, root, "documents"), _byte_vocabulary(), with_ids=False)
    return packing.pack_pieces(cut)
