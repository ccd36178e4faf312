"""Token ids of whole texts from ids of their parts.

A tokenizer never merges across certain white space, so a text's ids are those
of its parts, one after another. Parts repeat a lot: each task process keeps the
ids of those it has met, up to a fixed number, and only new ones are encoded,
many at a time. Known parts are held in a few arrays, not as Python objects,
which takes about 50 bytes for each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotmart.llm.textbatch import Text


class ChunkIds:
    """``cuts`` marks the bytes of UTF-8 text that start a new part; ``encode`` gives the ids of many parts as a list column of 32-bit numbers."""

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[pa.Array], pa.Array], most: int = 1_500_000):
        self.cuts, self.encode, self.most = cuts, encode, most
        self._forget()

    def _forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of the hashes

    def _find(self, parts: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The rows of known parts, -1 for others."""
        if not len(self.hashes):
            return np.full(len(parts), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        rows = self.rows[at]
        return np.where(pc.equal(self.parts.take(pa.array(rows)), parts).to_numpy(zero_copy_only=False), rows, -1)

    def _learn(self, parts: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode and keep new parts; return their rows."""
        rows = np.arange(len(self.parts), len(self.parts) + len(parts), dtype=np.int32)
        self.parts = pa.concat_arrays([self.parts, parts])
        self.ids = pa.concat_arrays([self.ids, self.encode(parts)])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.rows = np.insert(self.hashes, at, hashes[order]), np.insert(self.rows, at, rows[order])
        return rows

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; NULL and empty texts have none."""
        if not len(texts):
            return []
        text = Text(texts, lower=False)
        begins = self.cuts(text.data)
        begins[text.rows[text.rows < len(text.data)]] = True
        starts = np.flatnonzero(begins)
        bounds = np.append(starts, len(text.data)).astype(np.int32)
        every = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(text.data)).dictionary_encode()
        parts = every.dictionary
        spans = Text(parts, lower=False)
        hashes = spans.hash_spans(spans.rows[:-1], spans.rows[1:])
        rows = self._find(parts, hashes)
        if len(self.parts) + np.count_nonzero(rows < 0) > self.most:
            self._forget()
            rows[:] = -1
        if len(new := np.flatnonzero(rows < 0)):
            rows[new] = self._learn(parts.take(pa.array(new)), hashes[new])
        ids = self.ids.take(pa.array(rows[every.indices.to_numpy()]))
        at, ids = ids.offsets.to_numpy()[np.searchsorted(starts, text.rows)].tolist(), ids.values.to_numpy()
        return [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
