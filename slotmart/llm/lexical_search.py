"""Ranked search for a set of queries in whole texts.

The texts of a slice and the terms of the queries span a grid; a cell holds the
term's impact in the text. A quadtree over the grid keeps four bits for each
occupied cell, saying which quarters are occupied, and the highest impact
inside. A query follows the paths of all its terms at once: a range of texts can
score no more than the weighted sum of the terms' highest impacts there, so
ranges are halved best first until no other can reach the texts found so far.
Each task goes on with the best texts of the slices before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmart.llm.textbatch import MARKS, Words, slices
from slotmart.session import send_package

SLICE = 8 << 20
BATCH = 256  # ranges halved at once
NO_KEY = (1 << 63) - 1
N_TEXTS, N_TERMS = -1, -2

# For each of the 16 sets of occupied quarters and each quarter, how many occupied ones come before it; 4 if it is empty.
_BEFORE = np.array([[bin(s & ((1 << q) - 1)).count("1") if s >> q & 1 else 4 for q in range(4)] for s in range(16)])

_OCCUPIED = np.array([bin(s).count("1") for s in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of each number, with a zero bit before every one."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(keep)
    return x


class ImpactTree:
    """Quadtree of the highest impacts in a grid. Cell 0 stands for all empty ones, cell 1 is the whole grid."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = max(int(max(row.max(initial=0), column.max(initial=0))).bit_length(), 1)
        code = _spread(row) << np.uint64(1) | _spread(column)
        order = np.argsort(code)
        code, top = code[order], impact[order].astype(np.int64)
        sets, tops = [np.zeros(len(code), np.uint8)], [top]
        for _ in range(self.height):
            above = code >> np.uint64(2)
            first = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1]))) if len(code) else np.zeros(0, np.int64)
            quarter = (1 << (code & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
            sets.append(np.bitwise_or.reduceat(quarter, first) if len(code) else quarter)
            tops.append(np.maximum.reduceat(tops[-1], first) if len(code) else top)
            code = above[first]
        self.sets = np.concatenate([np.zeros(1, np.uint8), *sets[::-1]])
        self.tops = np.concatenate([np.zeros(1, np.int64), *tops[::-1]])
        # Cells follow each other level by level, so a cell's quarters come after those of all cells before it.
        self.below = np.concatenate(([2], 2 + np.cumsum(_OCCUPIED[self.sets])[:-1]))

    def quarters(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        before = _BEFORE[self.sets[cells], quarter]
        return np.where(before < 4, self.below[cells] + before, 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores, above 0 and at least ``least``, among which are the ``top`` highest and all equal to them."""
        found, scores = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        cells = np.full((1, len(rows)), int(len(self.tops) > 1), np.int64)
        bound, start, level = np.array([self.tops[cells[0]] @ weights]), np.zeros(1, np.int64), np.full(1, self.height)
        least = max(least, 1)
        while len(bound):
            if len(bound) > BATCH:
                order = np.argpartition(-bound, BATCH)
                now, later = order[:BATCH], order[BATCH:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            down = level[now] - 1
            upper = (rows[None, :] >> down[:, None] & 1) << 1
            halves = np.concatenate([self.quarters(cells[now], upper), self.quarters(cells[now], upper | 1)])
            sums = self.tops[halves] @ weights
            at = np.concatenate([start[now] * 2, start[now] * 2 + 1])
            down = np.concatenate([down, down])
            done = (down == 0) & (sums >= least)
            if done.any():
                found.append(at[done])
                scores = np.concatenate([scores, sums[done]])
                if len(scores) >= top:
                    least = max(least, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
            keep, go = later[bound[later] >= least], (down > 0) & (sums >= least)
            bound, start = np.concatenate([bound[keep], sums[go]]), np.concatenate([start[keep], at[go]])
            level, cells = np.concatenate([level[keep], down[go]]), np.concatenate([cells[keep], halves[go]])
        columns = np.concatenate(found)
        return columns[scores >= least], scores[scores >= least]


@dataclass
class Queries:
    """Terms of some queries: ``terms`` are sorted hashes; each query has rows into them and how often it holds each."""

    terms: np.ndarray
    rows: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        words = Words(texts, gaps=MARKS)
        terms, at = np.unique(words.hashes, return_inverse=True)
        each = [np.unique(at[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return cls(terms, [rows for rows, _ in each], [n for _, n in each])

    def cells(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and number of occurrences wherever a text holds a term of the queries."""
        at = np.minimum(np.searchsorted(self.terms, words.hashes), max(len(self.terms) - 1, 0))
        known = np.flatnonzero(self.terms[at] == words.hashes) if len(self.terms) else np.zeros(0, np.int64)
        text = np.searchsorted(words.first, known, side="right") - 1
        pairs, tf = np.unique(at[known] << 32 | text, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, tf


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, key, score) of texts among which are each query's ``top`` best."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, texts, terms = shared.value, 0, 0
        df = np.zeros(len(asked.terms), np.int64)
        for batch in slices(batches):
            words = Words(batch.column("text"), gaps=MARKS)
            texts += int(np.count_nonzero(np.diff(words.first)))
            terms += len(words.starts)
            df += np.bincount(asked.cells(words)[0], minlength=len(df))
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((held, [N_TEXTS, N_TERMS]))), pa.array(np.concatenate((df[held], [texts, terms])))], names=["term", "n"]
        )

    # At most one row for each term of the queries.
    totals = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_texts, n_terms = totals.pop(N_TEXTS, 0), totals.pop(N_TERMS, 0)
    weight = np.zeros(len(queries.terms), np.int64)
    for term, df in totals.items():
        weight[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df + 1)))
    weights = docs.sparkSession.sparkContext.broadcast(weight)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.rows]
        for batch in slices(batches, size=SLICE):
            words = Words(batch.column("text"), gaps=MARKS)
            term, text, tf = asked.cells(words)
            length = 75 + 25 * np.diff(words.first) * n_texts // max(n_terms, 1)
            tree = ImpactTree(term, text, 1_000_000_000 * tf // (1000 * tf + 12 * length[text]))
            keys = batch.column("key").to_numpy()
            for i, (rows, counts) in enumerate(zip(asked.rows, asked.counts, strict=True)):
                if not len(rows):
                    continue
                scores, of = best[i]
                column, more = tree.best(rows, weights.value[rows] * counts, top, int(scores[-1]) if len(scores) == top else 1)
                if len(column):
                    scores, of = np.concatenate((scores, more)), np.concatenate((of, keys[column]))
                    order = np.lexsort((of, -scores))[:top]
                    best[i] = scores[order], of[order]
        query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(b[k] for b in best)])) for k in (1, 0))], names=["query", "key", "score"]
        )

    return docs.mapInArrow(task, "query long, key long, score long")


def search_texts(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", block: int = 2000) -> DataFrame:
    """For each item the ``top`` texts with the highest scores above 0: ``item_key``, ``rank``, ``key`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased. Rare terms weigh more, further
    occurrences in a text count less, and so do all occurrences in long texts.
    ``key`` holds whole numbers. Equal scores go by ascending key, NULL last.
    Items and texts that are NULL or empty match nothing; repeated rows on either
    side each count; other columns are ignored. Items are held against all texts
    in blocks, which bounds what every task holds.
    """
    spark = docs.sparkSession
    send_package(spark)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).alias("item"), F.col(text).alias("text"))
    n_blocks, found = max(-(-asked.count() // block), 1), None
    for b in range(n_blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == b).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks().cast(pa.string()) if part.num_rows else pa.array([], pa.string())
        named = spark.createDataFrame(list(enumerate(part.column("item").to_pylist())), f"query long, item {asked.schema['item'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        best = _search(rows, Queries.of(texts), top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        best = best.join(F.broadcast(named), "query").select(
            F.col("item").alias(item_key), "rank", F.when(F.col("key") != NO_KEY, F.col("key")).alias(key), "score"
        )
        found = best if found is None else found.unionByName(best)
    return found
