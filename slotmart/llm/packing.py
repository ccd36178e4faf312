"""Pack token ids of documents into as few sequences of fixed length as possible.

Only documents longer than a sequence are cut. Pieces are spread over blocks of
many thousand sequences. In a block every piece first goes, longest first, where
it leaves the least room. A local search then works on the emptiest sequence: it
moves a piece elsewhere, or exchanges one or two of its pieces for a smaller one
of a fuller sequence. Each step makes a fuller sequence fuller and an emptier one
emptier, so the sum of squared fills grows, until sequences fall empty or no step
is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.llm.textbatch import slices
from slotmart.llm.token_files import text_coder
from slotmart.operators.keys import stable
from slotmart.session import send_package


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece when, longest first, each goes where it leaves the least room."""
    where, n = np.zeros(len(sizes), np.int64), 0
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    held = 0  # bit g is set while some sequence has room for exactly g more
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if fits := held >> size:
            room = size + (fits & -fits).bit_length() - 1
            own = rooms[room].pop()
            if not rooms[room]:
                held ^= 1 << room
        else:
            room, own, n = capacity, n, n + 1
        where[i] = own
        if room := room - size:
            held |= 1 << room
            rooms[room].append(own)
    return where


def _step(own: int, sizes: np.ndarray, where: np.ndarray, fill: np.ndarray, near: np.ndarray, capacity: int) -> bool:
    """Make sequence ``own`` emptier by one move or exchange with the pieces ``near``, those of sequences with room."""
    mine = np.flatnonzero(where == own)
    mine = mine[np.argsort(-sizes[mine], kind="stable")]
    room = np.where((fill > 0) & (fill < capacity), capacity - fill, 0)
    room[own] = 0
    room[fill < fill[own]] = 0
    for i in mine[np.concatenate(([True], np.diff(sizes[mine]) != 0))].tolist():
        fits = np.where(room >= sizes[i], room, capacity + 1)
        if fits[to := int(fits.argmin())] <= capacity:
            where[i] = to
            fill[to] += sizes[i]
            fill[own] -= sizes[i]
            return True
    its, space = sizes[near], room[where[near]]
    _, first = np.unique(sizes[mine], return_index=True)
    singles = [(i,) for i in mine[first].tolist()]
    # Of equal sizes two can be needed.
    some = [i for s in first.tolist() for i in mine[s : s + 2].tolist() if sizes[i] == sizes[mine[s]]]
    for given in (singles, ((a, b) for k, a in enumerate(some) for b in some[k + 1 :])):
        for pieces in given:
            more = int(sizes[list(pieces)].sum()) - its
            more = np.where((more > 0) & (more <= space), more, 0)
            if len(more) and more[at := int(more.argmax())]:
                back, to = near[at], where[near[at]]
                where[list(pieces)], where[back] = to, own
                fill[to] += more[at]
                fill[own] -= more[at]
                return True
    return False


def empty_sequences(sizes: np.ndarray, where: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing by moves and exchanges; sequences that fall empty are left out of the numbering.

    It goes over all sequences with room, emptiest first, and ends when a round
    empties none or when no packing could have fewer.
    """
    where = where.copy()
    fill = np.bincount(where, sizes).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)
    least = -(-int(sizes.sum()) // capacity)
    used = 0
    while least < np.count_nonzero(fill) != used:
        used = np.count_nonzero(fill)
        few = np.flatnonzero((fill > 0) & (fill < capacity))
        for own in few[np.argsort(fill[few], kind="stable")].tolist():
            if np.count_nonzero(fill) == least:
                break
            near = np.flatnonzero(fill[where] < capacity)
            while 0 < fill[own] < capacity and _step(own, sizes, where, fill, near[where[near] != own], capacity):
                pass
    return np.unique(where, return_inverse=True)[1]


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Ids of all texts, each followed by ``end_id``, in pieces of at most ``capacity``.

    Of a longer document the first piece may be shorter and all others are full.
    Columns: ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` and, unless left out, ``ids``. NULL and empty
    texts have the end id alone. Repeated rows each count; other columns are
    ignored.
    """
    spark = docs.sparkSession
    send_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = text_coder(definition.value), np.array([end_id], np.int32)
        for batch in slices(batches):
            found: list[tuple[int, int, int, np.ndarray]] = []
            for row, ids in enumerate(coder(batch.column("text"))):
                ids = np.concatenate((ids, end)).astype("<i4", copy=False)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                found += [(row, piece, a, ids[a:b]) for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            row, piece, start, ids = zip(*found, strict=True)
            n = np.array([len(x) for x in ids], np.int64)
            columns = [batch.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(n), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype(np.int32), np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = rows.schema["key"].dataType.simpleString()
    cut = rows.mapInArrow(task, f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)
    return cut.withColumnRenamed("key", key)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in the sequence, to pieces with a ``length`` of 1 to ``capacity``.

    Sequences have no gaps. ``block`` is how many sequences a task packs at a
    time, about; a block has one sequence at most that more pieces would fill,
    so larger blocks save next to nothing. All columns are kept.
    """
    pieces = stable(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    plain = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.repartition(max(-(-total // (capacity * block)), 1), F.xxhash64(*plain)).sortWithinPartitions("length", *plain)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column("length").to_numpy()
        where = empty_sequences(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(where, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate(([True], np.diff(where[order]) > 0))
        offset = before - before[first][where[order]]
        packed = table.take(pa.array(order)).append_column("sequence_id", pa.array((TaskContext.get().partitionId() << 32) + where[order]))
        yield from packed.append_column("offset", pa.array(offset)).combine_chunks().to_batches(max_chunksize=10_000)

    more = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.mapInArrow(task, T.StructType([*pieces.schema.fields, *more]))
