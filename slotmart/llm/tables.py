"""Sum fixed-size count tables that tasks have filled, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def table_rows(name: str, counts: np.ndarray, block: int) -> Iterator[tuple[str, int, bytes]]:
    """A task's counts (uint32) cut into blocks; blocks of zeros are left out."""
    for i in range(0, len(counts), block):
        part = counts[i : i + block]
        if part.any():
            yield name, i // block, part.astype(np.uint32).tobytes()


def sum_tables(rows: DataFrame, sizes: dict[str, int], block: int) -> dict[str, np.ndarray]:
    """Sums of the blocks in ``rows`` (name, block, counts); only the sums reach the driver.

    Each task holds the running sums of its blocks and reads the parts one
    after another, so memory is that of the tables, whose sizes are fixed.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, at, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(data, np.uint32).astype(np.uint64)
                sums[name, at] = sums[name, at] + part if (name, at) in sums else part
        if sums:
            names, at = zip(*sums, strict=True)
            data = [np.minimum(x, 0xFFFFFFFF).astype(np.uint32).tobytes() for x in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(at, pa.int32()), pa.array(data)], names=["name", "block", "counts"])

    out = {name: np.zeros(n, np.uint32) for name, n in sizes.items()}
    kind = "name string, block int, counts binary"
    # Two steps: parts of a block are first summed by many tasks.
    once = rows.select("name", "block", "counts").mapInArrow(add, kind)
    for r in once.repartition("name", "block").mapInArrow(add, kind).toLocalIterator():
        part = np.frombuffer(r.counts, np.uint32)
        out[r.name][r.block * block : r.block * block + len(part)] = part
    return out
