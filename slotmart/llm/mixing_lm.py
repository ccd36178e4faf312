"""Score texts with a language model that mixes predictions of single bits.

A text is its words, each with a space after it, and an end. Every character is
a few yes/no decisions down a fixed tree. Several contexts (the last three and
four bytes, the word so far, and that with the word before) each predict every
decision from how often each byte followed them in all training texts. These
counts are a distributed table that grows with the texts. What follows a word's
start is counted in runs of up to eight bytes, so a word pair takes one or two
entries, not one for each of its bytes; the counts of single bytes are sums over
neighbouring runs. The table is dealt into parts by context. Each slice of texts
asks the parts for its runs and gets the places where counts change. A
logistic mixer adds the predictions' log-odds with weights that depend on the
kind of decision. The weights start the same for all texts and are learned
online: each document refines its own after 64, 128, 256, ... bytes, from the
errors made since the last time. The summed cost of all decisions is the text's
log-probability, so it also gives bits per byte.

A base score, from counts of whole tokens over all training texts, comes along.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmart.llm.textbatch import Text, Words, mix, slices
from slotmart.operators.keys import stable
from slotmart.session import send_package

# Bytes in the order of how common they are in text; the first 8 take 4 decisions, the next 16 take 6, all others 10.
COMMON = " etaoinsrhldcumfpgwyb,.v"
END = 10
SLICE = 1 << 19  # bytes of text that a task works on at once
CACHED = 1 << 14  # bytes of text whose decisions are mixed at once
GATHER = 8 << 20  # bytes of text that ask for their counts together
PART_BYTES = 4 << 20  # bytes of text for each part of the context table
BUSY = 2000  # after words that are more than one in so many tokens, the first runs are short, which spreads them over the parts
STEP = 0.5
FIRST = np.array([0.36, 0.46, 0.22, 0.22], np.float32)  # weights before anything is learned, by context
END_TOKEN = 0x5851F42D4C957F2D  # stands for the end among token hashes


def _tree() -> tuple[np.ndarray, ...]:
    """For every byte its rank and the number of its decisions; by byte and depth the decision's node and answer."""
    rank = np.full(256, -1)
    rank[list(COMMON.encode())] = np.arange(24)
    rank[rank < 0] = np.arange(24, 256)
    length = np.where(rank < 8, 4, np.where(rank < 24, 6, 10))
    node, answer = np.zeros((256, 10), np.uint32), np.zeros((256, 10), bool)
    for b, r in enumerate(rank.tolist()):
        lead, value, size, base = ([0], r, 3, 2) if r < 8 else ([1, 0], r - 8, 4, 16) if r < 24 else ([1, 1], r, 8, 64)
        for d, bit in enumerate(lead):
            node[b, d], answer[b, d] = d, bit
        at = 1
        for d in range(size):
            bit = value >> (size - 1 - d) & 1
            node[b, len(lead) + d], answer[b, len(lead) + d] = base + at, bit
            at = 2 * at + bit
    return rank, length, node, answer


RANK, LENGTH, NODE, ANSWER = _tree()
RANK_LENGTH = LENGTH[np.argsort(RANK)]


def _shared() -> np.ndarray:
    """By the ranks of two bytes, how many decisions they share, the one where they part not among them."""
    order = np.argsort(RANK)
    node, answer = NODE[order], ANSWER[order]
    alike, shared = np.ones((256, 256), bool), np.zeros((256, 256), np.uint8)
    for d in range(10):
        alike &= (node[:, None, d] == node[:, d]) & (answer[:, None, d] == answer[:, d])
        shared += alike
    return shared


SHARED = _shared()
#: The mixer's gate: which of the two leading questions it is, or which group's own decisions.
GATE = np.zeros(512, np.int64)
GATE[1:], GATE[16:], GATE[64:] = 1, 2, 3


class Stream(Text):
    """The modelled bytes of a slice of texts, where each text starts, and their contexts."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column)
        n_words = np.diff(words.first)
        sizes = words.ends - words.starts
        owner = np.repeat(np.arange(len(n_words)), n_words)
        starts = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1] + owner
        self.data = np.full(int(sizes.sum()) + len(sizes) + len(n_words), 32, np.uint8)
        inside = np.zeros(len(words.data) + 1, np.int64)
        np.add.at(inside, words.starts, 1)
        np.add.at(inside, words.ends, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        self.data[at + np.repeat(starts - words.starts, sizes)] = words.data[at]
        self.rows = np.concatenate(([0], np.cumsum(np.bincount(owner, sizes + 1, len(n_words)).astype(np.int64) + 1)))
        self.data[self.rows[1:] - 1] = END

        self.contexts = {}
        last, packed = [], np.zeros(len(self.data), np.uint64)
        for k in range(1, 5):
            byte = np.concatenate((np.full(k, END, np.uint8), self.data[:-k]))[: len(self.data)]
            for j in range(k):
                first = self.rows[:-1] + j
                byte[first[first < self.rows[1:]]] = END
            packed = packed << np.uint64(8) | byte
            last.append(packed)
        self.contexts.update(zip(("three", "four"), last[2:], strict=True))
        # The word so far: from its start up to the byte before.
        begins = np.zeros(len(self.data), np.int64)
        begins[starts] = starts
        begins[self.rows[1:] - 1] = self.rows[1:] - 1
        np.maximum.accumulate(begins, out=begins)
        self.contexts["word"] = self.hash_spans(begins, np.arange(len(self.data)))
        # The same after the word before; text starts and ends count as words.
        full = np.append(self.contexts["word"], np.uint64(0))[np.maximum(begins - 1, 0)]
        full[begins == self.rows[:-1][np.repeat(np.arange(len(n_words)), np.diff(self.rows))]] = 0
        self.contexts["pair"] = self.contexts["word"] * np.uint64(5) + mix(full + np.uint64(1))
        # Words and ends, each with the word before it.
        self.starts = np.sort(np.concatenate((starts, self.rows[1:] - 1)))
        self.before = full[self.starts]

    def forget(self) -> None:
        """Keep only the bytes, where texts start, and the words' hashes."""
        self.contexts, self.before, self._sums = {}, None, None
        self.words.starts = self.words.ends = self.words.data = self.words._sums = None

    def runs(self, busy: np.ndarray, counted: np.ndarray) -> tuple[Runs, list[tuple[np.ndarray, np.ndarray]]]:
        """The distinct runs, counted in the texts that ``counted`` marks, and for each kind of context where its runs begin and which they are.

        The runs of one kind follow each other without gaps. ``busy`` are the words after which the first runs are short.
        """
        counts = np.repeat(counted.astype(np.int64), np.diff(self.rows))
        rank = np.append(RANK[self.data], np.zeros(8, np.int64)).astype(np.uint64)
        size = np.diff(np.append(self.starts, len(self.data)))
        begins, contexts, runs, sums, which = [], [], [], [], []
        # What follows the last four bytes also tells what follows the last three.
        places, first, four = _grouped(self.contexts["four"] << np.uint64(8) | rank[:-8])
        some = np.bincount(places, counts, len(first)).astype(np.int64)
        again, of, _ = _grouped(four >> np.uint64(16) << np.uint64(8) | four & np.uint64(255))
        single = {"four": (first, places, some), "three": (first[of], again[places], np.bincount(again, some, len(of)).astype(np.int64))}
        for k, (name, context) in enumerate(self.contexts.items()):
            if name in ("three", "four"):
                begin, place, n = single[name]
                run = rank[begin] << np.uint64(56)
            else:
                short = np.isin(self.before, busy) | (name == "word")
                lead = np.where(short, np.minimum((size + 1) // 2, 2), 0)
                n = lead + np.maximum(size - 4 * short + 7, 0) // 8
                i = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                begin = np.repeat(self.starts, n) + np.where(np.repeat(short, n), np.where(i < 2, 2 * i, 8 * i - 12), 8 * i)
                length, run = np.diff(np.append(begin, len(self.data))), np.zeros(len(begin), np.uint64)
                for j in range(8):
                    run |= np.where(j < length, rank[np.minimum(begin + j, len(self.data))], np.uint64(0)) << np.uint64(56 - 8 * j)
                place, n = np.arange(len(begin), dtype=np.int32), counts[begin]
            begins.append(begin)
            runs.append(run)
            sums.append(n)
            which.append(place)
            contexts.append(mix(context[begin] + np.uint64((k + 1) * 0x1E3779B97F4A7C15)) >> np.uint64(9))
        found = Runs(*(np.concatenate(x) for x in (contexts, runs, sums)))
        own = np.split(found.which, np.cumsum([len(b) for b in begins])[:-1])
        return found, [(None if len(w) == len(self.data) else b.astype(np.int32), o[w]) for b, w, o in zip(begins, which, own, strict=True)]


def _decisions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The byte, depth, node and answer of every decision."""
    length = LENGTH[data]
    byte = np.repeat(np.arange(len(data)), length)
    depth = np.arange(len(byte)) - np.repeat(np.cumsum(length) - length, length)
    flat = data[byte].astype(np.int64) * 10 + depth
    return byte, depth, NODE.ravel()[flat], ANSWER.ravel()[flat]


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which distinct key each one is, where each of those is found, and the distinct keys in order."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return which, order[new], keys[new]


class Runs:
    """Distinct runs after contexts, in order, with the sums of their ``counts``. ``which`` is the place of each one given."""

    def __init__(self, context: np.ndarray, run: np.ndarray, counts: np.ndarray):
        which, first, _ = _grouped(mix(context + mix(run)))
        context, run = context[first], run[first]
        place = np.lexsort((run, context))
        self.context, self.run = context[place], run[place]
        self.counts = np.bincount(which, counts, len(first)).astype(np.int64)[place]
        back = np.empty(len(place), np.int32)
        back[place] = np.arange(len(place), dtype=np.int32)
        self.which = back[which]

    def part(self, a: int, b: int) -> Runs:
        """Those from a to b, which are whole contexts."""
        part = copy(self)
        part.context, part.run, part.counts = self.context[a:b], self.run[a:b], self.counts[a:b]
        return part

    def shared(self) -> np.ndarray:
        """How many decisions each run shares with the one before it; -1 if its context is another."""
        byte = self.run.astype(">u8").view(np.uint8).reshape(-1, 8)
        differs = (byte[1:] != byte[:-1]).argmax(1)
        length = np.cumsum(RANK_LENGTH[byte[1:]], axis=1, dtype=np.int8)
        i = np.arange(len(differs))
        whole = np.where(differs > 0, length[i, differs - 1], 0)
        alike = whole + SHARED[byte[i, differs], byte[i + 1, differs]]
        return np.append(-1, np.where(self.context[1:] != self.context[:-1], -1, alike))[: len(self.run)].astype(np.int8)

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the answers so far were given: run, decision and count, wherever a decision changes the count.

        Decision -1 is the context itself. Sorted by run, then decision.
        """
        at, shared, counts, last = np.arange(len(self.run)), self.shared(), self.counts, np.full(len(self.run), -1)
        found = [(at[:0], shared[:0], counts[:0])]
        for d in [-1, *np.unique(shared[shared >= 0]).tolist()]:
            # Neighbours with the same answers up to this decision.
            first = np.flatnonzero(shared <= d)
            if not len(first):
                break
            size = np.diff(np.append(first, len(at)))
            now = np.repeat(np.add.reduceat(counts, first), size)
            new = np.flatnonzero(now != last)
            found.append((at[new], np.full(len(new), d, np.int8), now[new]))
            more = np.repeat(size > 1, size)
            at, shared, counts, last = at[more], shared[more], counts[more], now[more]
        run, decision, count = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(run, kind="stable")
        return run[order], decision[order], count[order]

    def answer(self, which: np.ndarray, shared: np.ndarray, changes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The changes for the runs at ``which``, without those that a run shares with the one asked for before it."""
        run, decision, count = changes
        first = np.searchsorted(run, np.arange(len(self.run) + 1))
        n = np.diff(first)[which]
        owner = np.repeat(np.arange(len(which)), n)
        at = np.arange(len(owner)) + np.repeat(first[which] - np.cumsum(n) + n, n)
        own = decision[at] >= shared[owner]
        return np.bincount(owner[own], minlength=len(which)).astype(np.uint8), decision[at[own]], count[at[own]]

    def odds(self, n: np.ndarray, decision: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of the answer to each decision of all runs, and where each run's begin. Takes what ``answer`` gave."""
        byte = self.run.astype(">u8").view(np.uint8).reshape(-1, 8)
        # After its last byte that is not a space a run has at most one space that counts.
        used = np.minimum(8 - (byte[:, ::-1] != 0).argmax(1) + 1, 8)
        used[self.run == 0] = 1
        length = np.cumsum(RANK_LENGTH[byte], axis=1)[np.arange(len(byte)), used - 1]
        first = np.cumsum(length) - length
        shared, run = self.shared(), np.repeat(np.arange(len(n)), n)
        # A change holds for all following runs that share its decision.
        until = np.empty(len(run), np.int64)
        for d in np.unique(decision).tolist():
            mine = np.flatnonzero(decision == d)
            heads = np.append(np.flatnonzero(shared <= d), len(n))
            until[mine] = heads[np.searchsorted(heads, run[mine], "right")]
        times = until - run
        which = np.repeat(np.arange(len(run)), times)
        run = run[which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        order = np.argsort(run * 128 + decision[which])
        run, which = run[order], which[order]
        decision, count = decision[which].astype(np.int64), count[which].astype(np.float64)
        # Between changes all answers are equally sure; nothing is known of what never occurred: even odds.
        before = np.append(0, count[:-1])[: len(count)]
        change = np.log((count + 0.1) / (np.where(decision < 0, 0, before - count) + 0.1))
        sure = np.log((count + 0.1) / 0.1)
        start = first[run] + decision
        stop = np.append(start[1:], length.sum())[: len(start)]
        stop = np.where(np.append(decision[1:] < 0, True)[: len(start)], first[run] + length[run], stop)
        values = np.stack((change, sure), 1).astype(np.float16).ravel()
        return np.repeat(values, np.stack((decision >= 0, stop - start - 1), 1).ravel()), first


def _pack(values: np.ndarray) -> bytes:
    """Compressed, all first bytes together, then all second ones, and so on."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    plain = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(plain.reshape(size, n).T).view(kind).ravel()


ASKED = "part int, slice long, contexts binary, sizes binary, runs binary, counts binary"


def _cuts(runs: Runs, bits: int) -> Iterator[tuple[int, int, int]]:
    """Which of the 2 ** bits parts runs fall into, and from where to where."""
    cuts = np.searchsorted(runs.context, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(55 - bits)).tolist()
    return ((part, a, b) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a)


def _dealt(runs: Runs, bits: int, name: int | None) -> Iterator[pa.RecordBatch]:
    """Runs with their counts, for each of the 2 ** bits parts."""
    for part, a, b in _cuts(runs, bits):
        context = runs.context[a:b]
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        data = [_pack(np.diff(context[first], prepend=np.uint64(0))), _pack(np.diff(np.append(first, b - a)).astype(np.uint32))]
        data += [pa.compress(runs.run[a:b].astype(">u8").tobytes(), "zstd", asbytes=True), _pack(runs.counts[a:b].astype(np.uint32))]
        columns = [pa.array([part], pa.int32()), pa.array([name], pa.int64()), *(pa.array([x], pa.binary()) for x in data)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "slice", "contexts", "sizes", "runs", "counts"])


def read_runs(contexts: bytes, sizes: bytes, runs: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context, run and count of all entries in a row of the context table."""
    n = _unpack(counts, np.uint32)
    context = np.repeat(np.cumsum(_unpack(contexts, np.uint64), dtype=np.uint64), _unpack(sizes, np.uint32))
    return context, np.frombuffer(pa.decompress(runs, 8 * len(n), "zstd", asbytes=True), ">u8").astype(np.uint64), n


def _tokens(rows: DataFrame) -> DataFrame:
    """How often each token occurs in ``text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def tokens() -> pa.RecordBatch:
            token, n = np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting])
            token, at = np.unique(token, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(np.bincount(at, n).astype(np.int64))], names=["token", "n"])

        for batch in slices(batches, size=SLICE):
            hashes = Words(batch.column("text")).hashes
            waiting.append(np.unique(np.append(hashes, np.full(batch.num_rows, END_TOKEN, np.uint64)), return_counts=True))
            size += len(waiting[-1][0])
            if size > 4_000_000:
                yield tokens()
                waiting, size = [], 0
        if waiting:
            yield tokens()

    return rows.select("text").mapInArrow(task, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _gathered(rows: DataFrame) -> DataFrame:
    """Slices of about ``GATHER`` bytes of text, each compressed in one row."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, i = [], 0, 0

        def texts() -> pa.RecordBatch:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                for batch in waiting:
                    writer.write_batch(batch)
            return pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + i]), pa.array([out.getvalue().to_pybytes()])], names=["slice", "data"])

        for batch in slices(batches, size=SLICE):
            waiting.append(batch)
            size += batch.column("text").nbytes
            if size >= GATHER:
                yield texts()
                waiting, size, i = [], 0, i + 1
        if waiting:
            yield texts()

    return rows.mapInArrow(task, "slice long, data binary")


def _runs(data: bytes, busy: np.ndarray, places: bool = True) -> tuple[Runs, list[tuple[pa.RecordBatch, Stream, list[tuple[np.ndarray, np.ndarray]]]]]:
    """The runs of a slice and, if ``places`` are wanted, for each of its batches where every context's runs begin and which they are."""
    batches, found = [], []
    for batch in pa.ipc.open_stream(data):
        stream = Stream(batch.column("text"))
        own, kinds = stream.runs(busy, batch.column("counted").to_numpy(zero_copy_only=False))
        stream.forget()
        if places:
            batches.append((batch, stream, kinds))
        found.append((own.context, own.run, own.counts))
    sizes, found = [len(x[0]) for x in found], [np.concatenate(x) for x in zip(*found, strict=True)]
    runs = Runs(*found)
    which = np.split(runs.which, np.cumsum(sizes)[:-1])
    for i, (batch, stream, kinds) in enumerate(batches):
        batches[i] = batch, stream, [(b, which[i][w]) for b, w in kinds]
    return runs, batches


def _asked(texts: DataFrame, bits: int, busy: np.ndarray, named: bool = True) -> DataFrame:
    """The runs of each slice for every part, with how often they occur in texts that are counted."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("slice").to_pylist(), batch.column("data"), strict=True):
                yield from _dealt(_runs(data.as_buffer(), busy, places=False)[0], bits, name if named else None)

    return texts.mapInArrow(task, ASKED)


def _steps(owner: np.ndarray, at: int) -> Iterator[tuple[int, int]]:
    """Cut sorted bytes into runs of whole texts that fit the processor's cache, from ``at`` on, and longer ones at each ``SLICE``."""
    new = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    cuts = new[np.flatnonzero(np.diff(new // CACHED, prepend=0))]
    cuts = np.unique(np.concatenate(([0, len(owner)], cuts, np.arange(0, len(owner), SLICE)))) + at
    return zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


@dataclass
class MixingModel:
    """``contexts``: how often runs of bytes followed contexts, in 2 ** ``bits`` parts. ``tokens``: counts of all training tokens. Both are tables.

    ``contexts`` are counted when they are used. ``busy`` are the most frequent tokens.
    """

    contexts: DataFrame | None
    bits: int
    tokens: DataFrame
    n_tokens: int
    n_distinct: int
    busy: np.ndarray

    @staticmethod
    def log10(odds: np.ndarray, first: list[np.ndarray], stream: Stream) -> np.ndarray:
        """The log10 probability of every text. ``first``: for each context, where in ``odds`` every byte's decisions begin."""
        n = len(stream.rows) - 1
        owner = np.repeat(np.arange(n), np.diff(stream.rows))
        place = np.arange(len(owner)) - stream.rows[owner]
        # Bytes by age in their text (under 64, under 128, under 256, ...), then by text.
        age = np.frexp(place >> 6)[1].astype(np.uint8)
        order = np.argsort(age, kind="stable")
        steps = np.searchsorted(age[order], np.arange(int(age.max(initial=0)) + 2))
        weight = np.tile(FIRST, (n, 4, 1))
        cost = np.zeros(n)
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            for a, b in _steps(owner[order[a:b]], a):
                part = order[a:b]
                byte, depth, node, answer = _decisions(stream.data[part])
                at = part[byte]
                sign = answer * np.float32(2) - 1
                votes = np.stack([odds[f[at] + depth].astype(np.float32) * sign for f in first])
                cell = owner[at] * 4 + GATE[node]
                mine = weight.reshape(n * 4, -1).T
                z = sum(mine[k][cell] * votes[k] for k in range(len(votes)))
                away = np.exp(-np.abs(z))
                cost += np.bincount(owner[at], np.log1p(away) + np.maximum(-z * sign, 0), n)
                p = np.maximum(away, z > 0) / (1 + away)
                miss, spread = answer - p, p * (1 - p)
                for k, vote in enumerate(votes):
                    push = np.bincount(cell, miss * vote, n * 4)
                    curve = np.bincount(cell, spread * vote * vote, n * 4)
                    weight[:, :, k] += (STEP / len(votes) * push / (curve + 20)).reshape(n, 4).astype(np.float32)
        return -cost / np.log(10)


def _vocabulary(docs: DataFrame, text: str, counted: Column) -> MixingModel:
    """A model that knows the tokens of the rows where ``counted`` holds, but no contexts."""
    send_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tokens = stable(_tokens(docs.where(counted).select(F.col(text).alias("text"))))
    total = tokens.agg(F.sum("n"), F.count("n")).first()
    busy = tokens.where(F.col("n") * BUSY > (total[0] or 0)).toArrow().column("token").to_numpy().view(np.uint64)
    # Texts begin after the word 0.
    return MixingModel(None, max(3, (size // PART_BYTES).bit_length()), tokens, total[0] or 0, total[1], np.append(busy, np.uint64(0)))


def train(docs: DataFrame, text: str = "text") -> MixingModel:
    """Count over all texts. All counts stay distributed tables."""
    model = _vocabulary(docs, text, F.lit(True))
    texts = _gathered(docs.select(F.col(text).alias("text"), F.lit(True).alias("counted")))
    return replace(model, contexts=_asked(texts, model.bits, model.busy, named=False))


def _answer(group: pa.Table) -> pa.Table:
    """Where counts change in the runs that slices of texts ask one part for; rows without a slice only add to the counts."""
    rows = [read_runs(*(group.column(c)[i].as_buffer() for c in ("contexts", "sizes", "runs", "counts"))) for i in range(group.num_rows)]
    runs = Runs(*(np.concatenate(x) for x in zip(*rows, strict=True)))
    changes, at, found = runs.changes(), 0, []
    for name, (context, _, _) in zip(group.column("slice").to_pylist(), rows, strict=True):
        which, at = runs.which[at : at + len(context)], at + len(context)
        if name is not None:
            asked = copy(runs)
            asked.context, asked.run = runs.context[which], runs.run[which]
            found.append((name, *(_pack(x) for x in runs.answer(which, asked.shared(), changes))))
    columns = list(zip(*found, strict=True)) or [[]] * 4
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    part = pa.array([group.column("part")[0].as_py()] * len(found), pa.int32())
    return pa.table([part, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["part", "slice", "sizes", "decisions", "counts"])


def score_texts(docs: DataFrame, model: MixingModel, key: str = "doc_id", text: str = "text", common: int = 200_000, counted: Column | None = None) -> DataFrame:
    """For every row of ``docs`` its key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    ``base_score`` sums log10((c+1)/(N+V+1)) over the tokens, with add-one
    smoothed counts. NULL and empty texts have one token, the end. Repeated rows
    each get their row; other columns are ignored. Counts of the ``common`` most
    frequent tokens go to every task; all others are joined by token. Rows where
    ``counted`` holds add their contexts to the model's.
    """
    spark = docs.sparkSession
    send_package(spark)
    top = model.tokens.orderBy(F.desc("n"), "token").limit(common).toArrow().sort_by("token")
    end = model.tokens.where(F.col("token") == END_TOKEN).first()
    ends = end.n if end else 0
    shared = spark.sparkContext.broadcast((top.column("token").to_numpy(), top.column("n").to_numpy()))
    counted = F.lit(False) if counted is None else F.coalesce(counted, F.lit(False))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), counted.alias("counted"))
    bits, busy = model.bits, model.busy

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        token, count = shared.value
        runs, batches = _runs(texts.column("data")[0].as_buffer(), busy)
        rows = {part: i for i, part in enumerate(told.column("part").to_pylist())}
        odds, places, size = [], [], 0
        for part, a, b in _cuts(runs, bits):
            n, decision, changed = (_unpack(told.column(c)[rows[part]].as_buffer(), k) for c, k in (("sizes", np.uint8), ("decisions", np.int8), ("counts", np.int64)))
            own, place = runs.part(a, b).odds(n, decision, changed)
            odds.append(own)
            places.append(place + size)
            size += len(own)
        odds, places = np.concatenate(odds), np.concatenate(places)
        found = []
        for batch, stream, kinds in batches:
            length = LENGTH[stream.data]
            depth = np.cumsum(length) - length
            decisions = [places[w] if b is None else np.repeat(places[w] - depth[b], np.diff(np.append(b, len(depth)))) + depth for b, w in kinds]
            first, n = stream.words.first, batch.num_rows
            own = stream.words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(token, own), max(len(token) - 1, 0))
            known = token[at] == own if len(token) else np.zeros(len(own), bool)
            logs = np.concatenate(([0.0], np.cumsum(np.where(known, np.log10(count[at] + 1.0), 0) if len(token) else np.zeros(len(own)))))
            seen = np.concatenate(([0], np.cumsum(known)))
            rare = pa.ListArray.from_arrays((first - seen[first]).astype(np.int32), own[~known])
            part = pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.diff(first) + 1),
                    pa.array(np.diff(seen[first]) + int(ends > 0)),
                    pa.array(np.diff(logs[first]) + np.log10(ends + 1)),
                    pa.array(MixingModel.log10(odds, decisions, stream)),
                    pa.array(np.diff(stream.rows)),
                    rare,
                ],
                names=["key", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare"],
            )
            found.append(part)
        return pa.Table.from_batches(found)

    kind = rows.schema["key"].dataType.simpleString()
    # The texts are dealt out once, for asking and for scoring.
    texts = _gathered(rows).repartition(1 << bits, "slice")
    asked = _asked(texts, bits, busy)
    told = (asked.unionByName(model.contexts) if model.contexts else asked).groupBy("part").applyInArrow(_answer, "part int, slice long, sizes binary, decisions binary, counts binary")
    scored = texts.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(score, f"key {kind}, n_tokens long, n_known long, logs double, score double, n_bytes long, rare array<long>")
    scored = stable(scored.withColumn("row", F.monotonically_increasing_id()))
    more = scored.select("row", F.explode("rare").alias("token")).join(model.tokens, "token")
    more = more.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    each = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return scored.drop("rare").join(more, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def score_split(docs: DataFrame, counted: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score_texts`` for all rows, by a model of those where ``counted`` holds. Each text is read for its contexts only once."""
    return score_texts(docs, _vocabulary(docs, text, counted), key, text, counted=counted)
