"""Encode and decode text with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of neighbouring symbol pairs that form a piece,
ordered by the piece's score and then by position. It takes the best pair,
joins it, and adds the pairs that the joined symbol forms with its neighbours,
until no pair is left. Symbols without a piece become their UTF-8 bytes. For a
short part the agenda is a plain list, for a long one a heap.

Every part of a text that a task meets for the first time is also encoded by
the sentencepiece library, many at once; a difference is an error.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.llm.chunks import ChunkIds
from slotmart.llm.textbatch import slices
from slotmart.session import send_package

SPACE = "▁"  # stands for a space inside pieces
SHORT = 40
NEVER = float("inf")  # the place on the agenda of a pair that forms no piece


def space_cuts(data: np.ndarray) -> np.ndarray:
    """The bytes of UTF-8 text where a run of spaces starts."""
    cuts = data == 32
    cuts[1:] &= ~cuts[:-1]
    return cuts


class PieceEncoder:
    """Encodes and decodes whole texts with the vocabulary in ``model``, the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        plain = [not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i)) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.scores = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if self.library.normalize("a  Bﬁ") != f"{SPACE}a{SPACE * 2}Bﬁ" or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the vocabulary must keep texts as they are and have white space only at the start of pieces")
        self.chunks = ChunkIds(space_cuts, self._checked)

    def merge(self, part: str) -> list[int]:
        """Ids of one part by the agenda of symbol pairs."""
        ids = []
        for symbol in self._merge_short(part) if len(part) <= SHORT else self._merge_long(part):
            known = self.ids.get(symbol)
            ids.extend([known] if known is not None else [self.bytes[b] for b in symbol.encode()])
        return ids

    def _merge_short(self, part: str) -> list[str]:
        symbols, score = list(part), self.scores.get
        agenda = [score(a + b, NEVER) for a, b in zip(part, part[1:], strict=False)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            del agenda[i]
            symbols[i] = joined = symbols[i] + symbols.pop(i + 1)
            if i < len(agenda):
                agenda[i] = score(joined + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + joined, NEVER)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        symbols: list[str | None] = list(part)
        scores = self.scores
        n = len(symbols)
        agenda = [(s, i, i + 1, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (s := scores.get(a + b)) is not None]
        heapq.heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            _, i, j, joined = heapq.heappop(agenda)
            if symbols[i] is None or symbols[j] is None or after[i] != j or symbols[i] + symbols[j] != joined:
                continue
            symbols[i], symbols[j] = joined, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (s := scores.get(joined + symbols[k])) is not None:
                    heapq.heappush(agenda, (s, i, k, joined + symbols[k]))
            if (h := before[i]) >= 0 and (s := scores.get(symbols[h] + joined)) is not None:
                heapq.heappush(agenda, (s, h, i, symbols[h] + joined))
        return [x for x in symbols if x is not None]

    def _checked(self, column: pa.Array) -> pa.Array:
        """Ids of parts that start with a space each. The library gets them without it, as it adds one to every text."""
        parts = pc.replace_substring(column, " ", SPACE).to_numpy(zero_copy_only=False).tolist()
        found = [self.merge(p) for p in parts]
        # A lone space is left out: without its first space it is an empty text.
        held = [(p, ids) for p, ids in zip(parts, found, strict=True) if p != SPACE]
        wanted = self.library.encode([p[1:].replace(SPACE, " ") for p, _ in held], num_threads=1)
        for (p, ids), want in zip(held, wanted, strict=True):
            if ids != want:
                raise ValueError(f"ids of {p[:80]!r} differ from the library's")
        return pa.array(found, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; NULL and empty texts have none."""
        led = pc.binary_join_element_wise("", pc.replace_substring(texts, SPACE, " "), " ")
        return self.chunks(pc.if_else(pc.equal(texts, ""), "", led))

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``ids`` (array of int) and ``decoded`` (the text that they decode to) for every row of ``docs``.

    NULL and empty texts have no ids and decode to an empty text. Repeated rows
    each get their row, other columns are ignored. The vocabulary file is read
    once, by the driver.
    """
    send_package(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.value not in _ENCODERS:  # a task process may run many tasks
            _ENCODERS.clear()
            _ENCODERS[model.value] = PieceEncoder(model.value)
        coder = _ENCODERS[model.value]
        for batch in slices(batches):
            ids = coder.encode(batch.column("text"))
            at = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(at, np.concatenate(ids)), pa.array([coder.decode(x) for x in ids], pa.string())],
                names=[key, "ids", "decoded"],
            )

    return rows.mapInArrow(task, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string")


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
