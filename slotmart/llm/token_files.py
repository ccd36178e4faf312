"""Token ids of a corpus as Parquet files made for selective reads.

A file holds one row per document: its key, its number of ids, the ids as a
list column, and a checksum. Rows are in ascending key order over all files.
The key and length columns are delta-encoded and the ids dictionary-encoded
where that is smaller; row groups are small, and pages carry indexes, so a
reader that wants some keys, or only lengths, fetches little else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotmart.llm.chunks import ChunkIds
from slotmart.llm.textbatch import SPACE, Text, slices
from slotmart.session import send_package
from slotmart.sources.store import new_run_folder

# A byte-level vocabulary starts a new token where white space follows other text. This is white space beyond ASCII.
WIDE_WHITE = np.array([int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"])
_CODERS: dict[str, ChunkIds] = {}


def _white_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters that end before these places, none of them 0, are white space."""
    found = SPACE[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] > 127)
    last, middle, first = (data[np.maximum(at[wide] - k, 0)].astype(np.int64) for k in (1, 2, 3))
    two = middle << 8 | last
    found[wide] = np.isin(two, WIDE_WHITE) | np.isin(first << 16 | two, WIDE_WHITE)
    return found


def white_cuts(data: np.ndarray) -> np.ndarray:
    """The bytes of UTF-8 text where ASCII white space follows other text than white space."""
    cuts = SPACE[data]
    at = np.flatnonzero(cuts[1:]) + 1
    cuts[at] = ~_white_before(data, at)
    return cuts


class PartEncoder:
    """Encodes many parts of texts at once.

    One call of the library costs more than a short part does. So parts that
    start with white space and end without it are joined to one text, and its
    ids are dealt out again by the bytes that each stands for.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        # A byte-level vocabulary has one character for each byte of a token, except in added tokens.
        added = self.library.get_added_tokens_decoder()
        self.size = np.zeros(self.library.get_vocab_size() + 1, np.int64)
        for token, i in self.library.get_vocab().items():
            self.size[i] = len(token.encode() if i in added else token)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, parts: pa.Array) -> pa.Array:
        text = Text(parts, lower=False)
        inner = SPACE[text.data[text.rows[:-1]]] & ~_white_before(text.data, text.rows[1:])
        alone, inner = np.flatnonzero(~inner), np.flatnonzero(inner)
        found = self._ids(parts.take(pa.array(alone)).to_pylist())
        sizes = [np.array([len(x) for x in found], np.int64)]
        for k in range(0, len(inner), 2000):
            block = Text(parts.take(pa.array(inner[k : k + 2000])), lower=False)
            (ids,) = self._ids([block.data.tobytes().decode()])
            ends = np.searchsorted(np.cumsum(self.size[ids]), block.rows[1:]) + 1
            found.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        at = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        ids = pa.ListArray.from_arrays(at, np.concatenate([np.zeros(0, np.int32), *found]))
        return ids.take(pa.array(np.argsort(np.concatenate((alone, inner)))))


def text_coder(definition: str) -> ChunkIds:
    """Gives the ids of whole texts under a byte-level vocabulary; kept for the next task of the process."""
    if definition not in _CODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _CODERS.clear()
        _CODERS[definition] = ChunkIds(white_cuts, PartEncoder(definition))
    return _CODERS[definition]


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
    out: str | None = None,
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 256 << 10,
) -> str:
    """Write the ids of all texts, each followed by ``end_id``; return the folder.

    The columns are ``key``, ``n_tokens``, ``ids`` and ``ids_crc32``. NULL and
    empty texts have the end id alone. Rows that repeat a key are all written,
    in the order of their texts; a NULL key comes first. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    send_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_coder(definition.value)
        end = np.array([end_id], np.int32)
        for batch in slices(batches):
            ids = [np.concatenate((x, end)) for x in coder(batch.column("text"))]
            n = np.array([len(x) for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(n),
                    pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype(np.int32), np.concatenate(ids)),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ],
                names=["key", "n_tokens", "ids", "ids_crc32"],
            )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids array<int>, ids_crc32 long"
    folder = new_run_folder(spark, "tokens", out)
    (
        rows.mapInArrow(task, schema)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.enable.dictionary#key", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("compression", "zstd")
        .parquet(folder)
    )
    return folder


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: ``key``, ``n_tokens``, ``ids_crc32`` and ``start`` for every row.

    The checksum is that of the ids as read. ``start`` is the number of ids in
    all rows before: files follow each other in key order, so it is a running
    total inside a file plus the totals of earlier files, of which there is one
    row each.
    """
    send_package(spark)
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = spark.read.parquet(folder).select(
        "key", "n_tokens", "ids", number.alias("file"), F.col("_metadata.row_index").alias("row")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            n = pa.array(np.diff(at).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), n, pa.array(crc, pa.int64()), batch.column("file"), batch.column("row")],
                names=["key", "n_tokens", "ids_crc32", "file", "row"],
            )

    read = rows.mapInArrow(task, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids_crc32 long, file long, row long")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = offsets.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    above = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(above), F.lit(0))
    return read.withColumn("inside", inside).join(F.broadcast(offsets), "file").select(
        "key", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
