"""Find benchmark items inside long documents.

Items and documents are sets of five-word shingles. An item is short and a
document long, so their similarity says little; what counts is containment, the
share of the item's shingles that the document has. Items are partitioned by
size. For a partition with items of s to 2s shingles, documents are read in
windows of 4s shingles that overlap by half, so every passage of that size lies
whole in one window of comparable size. Item and window are compared by MinHash
with one permutation: each keeps its smallest hash in every bin, and one equal
bin makes the item a candidate. Exact containment in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmart.llm.textbatch import Words, shingle_sets, text_column, windows
from slotmart.session import send_package

SHINGLE = 5
BINS = 64  # per shingle of the partition's smallest item
FEW = 8  # items with fewer shingles have too few minima to compare: any shared one makes them candidates
MATCH = "array<struct<item:int,item_shingles:int,shared_shingles:int>>"


class ItemIndex:
    """MinHash signatures of a block of items, for look-up by hash."""

    def __init__(self, texts: pa.Array, threshold: float):
        self.sets = shingle_sets(Words(texts), SHINGLE)
        self.least = [max(int(np.ceil(threshold * len(s) - 1e-9)), 1) for s in self.sets]
        keys, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, s in enumerate(self.sets):
            if len(s):
                # Sets are sorted, so the first hash of each bin is its smallest.
                _, first = np.unique(s & np.uint64(self.bins(i) - 1), return_index=True)
                keys.append(s[first])
                items.append(np.full(len(first), i))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.items = np.concatenate(keys)[order], np.concatenate(items)[order]

    def size(self, item: int) -> int:
        """The lower size bound of the item's partition, a power of two."""
        return 1 << (len(self.sets[item]).bit_length() - 1)

    def bins(self, item: int) -> int:
        return BINS * self.size(item)

    def same_minimum(self, item: int, text: np.ndarray, at: int) -> bool:
        """Whether the hash at a place is the smallest of its bin in a window around it."""
        if len(self.sets[item]) < FEW:
            return True
        step, mask = 2 * self.size(item), np.uint64(self.bins(item) - 1)
        for start in (at // step * step, at // step * step - step):
            window = text[max(start, 0) : start + 2 * step]
            if window[(window & mask) == (text[at] & mask)].min() == text[at]:
                return True
        return False

    def find(self, column: pa.Array) -> pa.Array:
        """For every text its matches: item, its number of shingles and how many of them the text has."""
        words = Words(column)
        every = windows(words.hashes, SHINGLE)
        n_words = np.diff(words.first)
        low = np.searchsorted(self.keys, every)
        near = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == every) if len(self.keys) else np.zeros(0, np.int64)
        row = np.searchsorted(words.first, near, side="right") - 1
        inside = near + SHINGLE <= words.first[row + 1]
        near, row = near[inside], row[inside]
        short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE)) if len(self.keys) else []
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for r in np.unique(np.concatenate((row, short)).astype(np.int64)).tolist():
            a, b = int(words.first[r]), int(words.first[r + 1])
            if b - a < SHINGLE:
                text = shingle_sets(Words(column.slice(r, 1)), SHINGLE)[0]
                places = [0]
            else:
                text, places = every[a : b - SHINGLE + 1], (near[row == r] - a).tolist()
            own, tried = np.unique(text), set()
            for at in places:
                for k in range(np.searchsorted(self.keys, text[at]), np.searchsorted(self.keys, text[at], side="right")):
                    item = int(self.items[k])
                    if item not in tried and self.same_minimum(item, text, at):
                        tried.add(item)
                        shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                        if shared >= self.least[item]:
                            found[r].append({"item": item, "item_shingles": len(self.sets[item]), "shared_shingles": shared})
        kind = pa.list_(pa.struct([("item", pa.int32()), ("item_shingles", pa.int32()), ("shared_shingles", pa.int32())]))
        return pa.array(found, kind)


def leak_columns(items: DataFrame, text: str = "text", key: str = "item_id", threshold: float = 0.75, block: int = 20_000) -> Iterator[tuple[Callable[[Column], Column], list]]:
    """For each block of items, a column function that finds them in texts, and the keys of its items.

    Items are the stated query set: blocks bound what is sent to the executors,
    and each block is held against all documents.
    """
    spark = items.sparkSession
    send_package(spark)
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text"))
    n_blocks = max(-(-rows.count() // block), 1)
    for b in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks)) == b).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks().cast(pa.string()) if part.num_rows else pa.array([], pa.string())
        index = spark.sparkContext.broadcast(ItemIndex(texts, threshold))
        yield text_column(lambda column, index=index: index.value.find(column), MATCH), part.column("key").to_pylist()


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.75, block: int = 20_000) -> DataFrame:
    """One row per document row and item of which it holds at least ``threshold`` of the shingles.

    Columns: the document's key, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. An item of under five words is one
    shingle, found only in texts that consist of it. NULL and empty texts and
    items match nothing; repeated rows on either side each count; other columns
    are ignored.
    """
    spark, found = docs.sparkSession, None
    for leaks, keys in leak_columns(items, threshold=threshold, block=block):
        rows = docs.select(F.col(key).alias("key"), F.explode(leaks(F.col(text))).alias("m"))
        named = spark.createDataFrame(list(enumerate(keys)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        rows = rows.select("key", "m.*").join(F.broadcast(named), "item").drop("item")
        found = rows if found is None else found.unionByName(rows)
    share = F.col("shared_shingles") / F.col("item_shingles")
    return found.select(F.col("key").alias(key), "item_id", "item_shingles", "shared_shingles", share.alias("containment"))
