"""Admission against a running balance, one request at a time per key.

A request is rejected when the balance is below its quantity (a NULL on
either side passes); a request that is rejected for any reason leaves the
balance alone, so a later, smaller request may still pass. That is not a
running sum, and no window function expresses it. The requests of a key are
walked in order, but not in one task:

* requests are range-partitioned on (key, order), so a hot key spans several
  partitions and all partitions are about equally large;
* only the first and last key of a partition can go on in another one. For
  those keys the bare quantities are packed, with figures that tell whether a
  starting balance accepts all of them or none. One pass over these packs gives
  each key's balance at the start of each of its partitions; it only has to
  look at single quantities where the balance runs out;
* from these starts all partitions are decided at the same time.

The number of Spark jobs does not grow with the data, and every task holds one
Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.operators.keys import by_range, stable

INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"


def _fold(key: str, qty: str, reject: str, deductions: int, wide: bool):
    """Decide sorted requests, starting at ``_begin`` for every key and partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = object()
        balance = None
        for rb in batches:
            columns = [rb.column(c).to_pylist() for c in (key, "_part", qty, reject, "_begin")]
            accepted, reasons, after = [], [], []
            for k, part, q, rj, begin in zip(*columns, strict=True):
                if (k, part) != current:
                    current = k, part
                    balance = begin
                if balance is not None and q is not None and balance < q:
                    accepted.append(False)
                    reasons.append(INSUFFICIENT_STOCK)
                elif rj is not None:
                    accepted.append(False)
                    reasons.append(rj)
                else:
                    accepted.append(True)
                    reasons.append(None)
                    if balance is not None:
                        balance = None if q is None else balance - deductions * q
                after.append(balance)
            yield pa.RecordBatch.from_arrays(
                [
                    *rb.columns,
                    pa.array(accepted, pa.bool_()),
                    pa.array(reasons, pa.string()),
                    pa.array(after, pa.int64() if wide else pa.int32()),
                ],
                names=[*rb.schema.names, "Accepted", "Reason", "StockAfter"],
            )

    return run


def _pack(key: str, qty: str, reject: str, start: str, deductions: int):
    """One row for each run of a key in a batch: what it does to a balance.

    ``need`` is the least balance that accepts all its requests and ``total``
    what they then take; a balance under ``least`` accepts none. ``ends`` tells
    that a missing quantity ends the balance. Rejected requests and quantities
    of zero change nothing and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for rb in batches:
            keys, parts = rb.column(key).to_pylist(), rb.column("_part").to_numpy()
            quantity, open_ = rb.column(qty), rb.column(reject).is_null().to_numpy(zero_copy_only=False)
            missing = quantity.is_null().to_numpy(zero_copy_only=False) & open_
            counts = quantity.fill_null(0).to_numpy().astype(np.int64)
            firsts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1] or parts[i] != parts[i - 1]]
            rows = []
            for a, b in zip(firsts, [*firsts[1:], len(keys)], strict=True):
                taken = counts[a:b][open_[a:b] & (counts[a:b] != 0)]
                upto = deductions * np.cumsum(taken)
                need = (taken + upto - deductions * taken).max(initial=np.iinfo(np.int64).min)
                least = taken.min(initial=np.iinfo(np.int64).max)
                total = upto[-1] if len(upto) else 0
                turn += 1
                rows.append((rb.column(start)[a].as_py(), int(parts[a]), turn, bool(missing[a:b].any()), int(need), int(total), int(least), taken.tobytes()))
            kinds = (rb.schema.field(start).type, pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(
                [rb.column(key).take(pa.array(firsts, pa.int64())), *columns],
                names=[key, "_begin", "_part", "turn", "ends", "need", "total", "least", "quantities"],
            )

    return run


def _chain(key: str, deductions: int):
    """The balance of each key at the start of each of its partitions, from its packs in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = object()
        part = balance = None
        for rb in batches:
            begun = []
            for i, r in enumerate(rb.drop_columns([key]).to_pylist()):
                k = rb.column(key)[i].as_py()
                if k != current:
                    current, part, balance = k, None, r["_begin"]
                if r["_part"] != part:
                    part = r["_part"]
                    begun.append((i, part, balance))
                if balance is None or r["ends"]:
                    balance = None
                elif balance >= r["need"]:
                    balance -= r["total"]
                elif balance >= r["least"]:
                    for q in np.frombuffer(r["quantities"], np.int64).tolist():
                        if balance >= q:
                            balance -= deductions * q
            at, parts, starts = zip(*begun, strict=True) if begun else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [rb.column(key).take(pa.array(at, pa.int64())), pa.array(parts, pa.int32()), pa.array(starts, pa.int64())],
                names=[key, "_part", "_carried"],
            )

    return run


def _carried(
    placed: DataFrame, key: str, order: Sequence[str], qty: str, reject: str, start: str, deductions: int
) -> DataFrame | None:
    """(key, _part, _carried) for keys in several partitions: at most two rows a partition. None without such keys."""
    ends = placed.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    split = (
        ends.select(F.explode(F.array_distinct(F.array("_first", "_last"))).alias(key))
        .groupBy(key)
        .count()
        .where("count > 1")
        .select(key)
    )
    if split.isEmpty():
        return None
    kind, begin = placed.schema[key].dataType.simpleString(), placed.schema[start].dataType.simpleString()
    packs = (
        placed.select(key, "_part", *order, qty, reject, start)
        .join(F.broadcast(split), key, "left_semi")
        .repartition(key, "_part")
        .sortWithinPartitions(key, "_part", *order)
        .mapInArrow(
            _pack(key, qty, reject, start, deductions),
            f"`{key}` {kind}, _begin {begin}, _part int, turn long, ends boolean, need long, total long, least long, quantities binary",
        )
    )
    return (
        packs.repartition(key)
        .sortWithinPartitions(key, "_part", "turn")
        .mapInArrow(_chain(key, deductions), f"`{key}` {kind}, _part int, _carried long")
    )


def admit_in_order(
    requests: DataFrame,
    key: str,
    order: Sequence[str],
    qty: str = "Quantity",
    reject: str = "Reject",
    start: str = "StartStock",
    deductions: int = 1,
    wide: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Decide each request against its key's running balance.

    ``requests`` holds one row per request with the key, the ordering columns
    (a total order), the quantity, ``reject`` (the reason a later check would
    reject it, NULL if none) and ``start`` (the key's starting balance, NULL
    when the key has none). An accepted request lowers the balance by
    ``deductions`` times its quantity; a NULL quantity makes it NULL. Without a
    balance no request fails for it.

    Adds ``Accepted``, ``Reason`` and ``StockAfter`` (the key's balance right
    after the request), an int, or a long when ``wide``. Rows are returned in
    no particular order. For ``ranges`` see ``keys.by_range``.
    """
    placed = stable(by_range(requests, [key, *order], ranges).withColumn("_part", F.spark_partition_id()))
    carried = _carried(placed, key, order, qty, reject, start, deductions)
    if carried is None:
        begun = placed.withColumn("_begin", F.col(start))
    else:
        begin = F.when(F.col("_later"), F.col("_carried")).otherwise(F.col(start)).alias("_begin")
        begun = placed.join(F.broadcast(carried.withColumn("_later", F.lit(True))), [key, "_part"], "left").select(
            *placed.columns, begin
        )
    decided = T.StructType(
        [
            *begun.schema.fields,
            T.StructField("Accepted", T.BooleanType()),
            T.StructField("Reason", T.StringType()),
            T.StructField("StockAfter", T.LongType() if wide else T.IntegerType()),
        ]
    )
    return (
        begun.repartition(key, "_part")
        .sortWithinPartitions(key, "_part", *order)
        .mapInArrow(_fold(key, qty, reject, deductions, wide), decided)
        .drop("_part", "_begin")
    )


def final_balance(decided: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each key's balance after its last request: (key, StockAfter)."""
    return decided.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by("StockAfter", F.struct(*order)).alias("StockAfter")
    )
