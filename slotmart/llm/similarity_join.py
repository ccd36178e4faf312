"""Group documents whose sets of five-word shingles are similar, losing no pair.

Two documents are linked when their sets' Jaccard similarity reaches a
threshold. Signatures find the candidates: the domain of shingle hashes is
partitioned so finely that a set has one member in each part it touches, and a
set signs with as many of its parts as could differ from a similar set, plus
one. Parts are taken in one order for all sets, so similar sets share one. The
order puts shingles that many documents have last, from counts over all
documents; it changes how many candidates there are, never which links are found.

Equal sets are one node from the start. In a group of nodes that share a
signature, each is first held against the most central one, so a family of
thousands of near copies costs thousands of comparisons, not millions. Of the
pairs that this leaves in different components, those are compared one by one
whose sizes, shared signatures and their places in both orders allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmart.llm.tables import sum_tables, table_rows
from slotmart.llm.textbatch import Words, mix, shingle_sets, slices
from slotmart.operators.keys import stable
from slotmart.session import send_package

SHINGLE = 5
COUNTERS, BLOCK = 1 << 20, 1 << 14
SHIFT = np.uint64(64 - 20)
#: Signatures are shuffled with 48 of their bits, which is ample; rare false matches are found out with all others.
SIGN = np.uint64(0xFFFFFFFFFFFF0000)
#: A shuffled row holds a set's size and the signature's place in its order, in this many steps, as one number.
STEPS = 256


def _node(s: np.ndarray) -> int:
    """A set's identity: a hash of its members, whatever their number."""
    return int((mix(s + np.uint64(len(s))).sum(dtype=np.uint64)).astype(np.int64))


def _sets(column: pa.Array) -> tuple[list[np.ndarray], list[int | None]]:
    sets = shingle_sets(Words(column), SHINGLE)
    return sets, [_node(s) if len(s) else None for s in sets]


def _scan(rows: DataFrame) -> DataFrame:
    """One pass over the texts: each document's node and set size, and each task's shingle counts."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in slices(batches):
            sets, nodes = _sets(batch.column("text"))
            counts += np.bincount((np.concatenate(sets) >> SHIFT).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), *(pa.nulls(n, t) for t in (pa.string(), pa.int32(), pa.binary()))],
                names=["key", "node", "n", "name", "block", "counts"],
            )
        for name, block, data in table_rows("shingles", counts, BLOCK):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, key_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([name]), pa.array([block], pa.int32()), pa.array([data])],
                names=["key", "node", "n", "name", "block", "counts"],
            )

    key_type = rows.limit(0).toArrow().schema.field("key").type
    return rows.mapInArrow(task, f"key {rows.schema['key'].dataType.simpleString()}, node long, n long, name string, block int, counts binary")


def _signatures(rows: DataFrame, order: np.ndarray, percent: int) -> DataFrame:
    """The signatures of every distinct set: the first parts of its order that a similar set need not share, and one more."""
    level = rows.sparkSession.sparkContext.broadcast(order)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies in the same task sign once
        for batch in slices(batches):
            signs, nodes, sizes = [], [], []
            for s, node in zip(*_sets(batch.column("text")), strict=True):
                if node is None or node in done:
                    continue
                done.add(node)
                first = len(s) - -(-percent * len(s) // 100) + 1
                signs.append(s[np.argsort(level.value[(s >> SHIFT).astype(np.int64)], kind="stable")[:first]])
                nodes.append(node)
                sizes.append(len(s) * STEPS + np.arange(first) * STEPS // len(s))
            if signs:
                each = [len(x) for x in signs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.concatenate(signs) & SIGN).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), each)), pa.array(np.concatenate(sizes))],
                    names=["sign", "node", "at"],
                )

    return rows.select("text").mapInArrow(task, "sign long, node long, at long")


def _kept_sets(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the given nodes. A bit table of fixed size spares most other documents the shuffle."""
    bits = 1 << 23

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(bits // 32, np.uint32)
        for batch in batches:
            at = batch.column("node").to_numpy().view(np.uint64) % np.uint64(bits)
            np.bitwise_or.at(seen, (at >> np.uint64(5)).astype(np.int64), np.uint32(1) << (at & np.uint64(31)).astype(np.uint32))
        if seen.any():
            yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()])], names=["bits"])

    table = np.zeros(bits // 32, np.uint32)
    for r in nodes.select("node").mapInArrow(mark, "bits binary").toLocalIterator():
        table |= np.frombuffer(r.bits, np.uint32)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in slices(batches):
            found = []
            for s, node in zip(*_sets(batch.column("text")), strict=True):
                if node is not None and node not in done:
                    done.add(node)
                    at = (node & (1 << 64) - 1) % bits
                    if int(shared.value[at >> 5]) >> (at & 31) & 1:
                        found.append((node, s.tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found])], names=["node", "members"])

    return rows.select("text").mapInArrow(task, "node long, members binary").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if len(x) > len(y):
                x, y = y, x
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    left = sets.select(F.col("node").alias("a"), F.col("members").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("two"))
    return pairs.join(left, "a").join(right, "b").where(similar("one", "two")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (a, b) the smallest node that it reaches, as ``label``."""
    both = stable(links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct())
    labels = stable(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        # The smallest label among the neighbours, then the label of that label.
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = stable(step.join(jump, "label", "left").select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")))
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, rounds: int = 1) -> DataFrame:
    """For every row of ``docs`` its key, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Words are compared without regard to the case of A-Z. A text of under five
    words is one shingle; NULL texts and texts without words have none, are
    linked with nothing and get their own key. Rows that repeat a text are
    linked; a NULL key never becomes an id unless all keys of a group are NULL.
    Other columns are ignored. ``rounds`` is how often groups are held against
    one member before the pairs left over are compared; results do not depend
    on it.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    send_package(docs.sparkSession)
    scan = stable(_scan(rows))
    members = scan.where("name is null").select("key", "node", "n")
    counts = sum_tables(scan.where("name is not null"), {"shingles": COUNTERS}, BLOCK)["shingles"].astype(np.float64)
    # Counters also hold rarer shingles that share them; only what stands out is put back, by powers of two.
    order = np.clip(np.log2(np.maximum(counts, 1) / (4 * counts.mean() + 16)) + 1, 0, 60).astype(np.uint8)

    signs = _signatures(rows, order, percent)
    group = Window.partitionBy("sign")
    live = signs.withColumn("first", F.min("node").over(group)).withColumn("last", F.max("node").over(group)).withColumn("size", F.count("node").over(group))
    live = stable(live.where("first < last").drop("first", "last").distinct())
    # The text that a family was copied from has none of the copies' own changes, so it is in the most and the largest groups.
    core = stable(live.groupBy("node").agg(F.sum("size").alias("core")))
    n = F.floor(F.col("at") / STEPS)
    live = live.select("sign", "node", n.alias("n"), F.floor(F.col("at") % STEPS * n / STEPS).alias("place")).join(core, "node")
    # Similar sets of n and m shingles share this many. So the first that they share has at most the others before it in
    # both orders, and the same holds with ``more`` others for the next ones, of which there must then be as many.
    shared = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    more = F.least(F.floor(F.least("n", "m") / 50), shared - F.ceil(F.greatest("n", "m") * percent / 100))
    fits = (more >= 0) & (F.col("place") <= F.col("n") - shared + more) & (F.col("its_place") <= F.col("m") - shared + more)
    fits &= F.col("label") != F.col("its_label")
    pair = F.least("node", "with").alias("a"), F.greatest("node", "with").alias("b")

    tried = links = None
    labels = members.sparkSession.createDataFrame([], "node long, label long")
    for k in range(rounds + 1):
        placed = live.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        hub = F.max_by(F.struct("node", "n", "place", "label"), F.struct("core", "node")).alias("hub")
        spread = placed.groupBy("sign").agg(F.min("label").alias("low"), F.max("label").alias("high"), hub).where("low < high")
        if k < rounds:
            # Of all that its groups are held against, a node meets the one it shares most signatures with.
            near = placed.join(spread.select("sign", "hub.*").toDF("sign", "with", "m", "its_place", "its_label"), "sign").where(fits)
            near = near.groupBy("node", "with", more.alias("more")).count().where("count > more").groupBy("node").agg(F.max_by("with", F.struct("count", "with")).alias("with"))
            pairs = near.select(*pair).distinct()
        else:
            # Of a pair in different components one is outside the group's lowest component.
            outside = placed.join(spread.select("sign", "low"), "sign").where("label > low")
            outside = outside.select("sign", "low", "node", "n", "place", "label").toDF("sign", "low", "with", "m", "its_place", "its_label")
            near = placed.join(outside, "sign").where(fits & ((F.col("label") == F.col("low")) | (F.col("node") < F.col("with"))))
            pairs = near.groupBy(*pair, more.alias("more")).count().where("count > more").select("a", "b")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stable(pairs)
        if pairs.isEmpty():
            continue
        tried = pairs if tried is None else tried.unionByName(pairs)
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        found = stable(_verified(pairs, stable(_kept_sets(rows, nodes)), percent))
        links = found if links is None else links.unionByName(found)
        labels = components(links)

    placed = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = placed.where("label is not null").groupBy("label").agg(F.min("key").alias("component_id"))
    return placed.join(first, "label", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
