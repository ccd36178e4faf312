import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotmart.llm.packing import best_fit, cut_documents, empty_sequences, pack_pieces


def test_search_empties_sequences_and_keeps_all_pieces():
    # The 4 changes places with the 3, which then fits beside the 7.
    assert empty_sequences(np.array([6, 3, 7, 4]), np.array([0, 0, 1, 2]), 10).tolist() == [0, 1, 1, 0]
    rng = np.random.default_rng(4)
    for low, high in ((1, 100), (30, 54), (45, 75), (1, 6)):
        sizes = rng.integers(low, high + 1, 2000)
        start = best_fit(sizes, 100)
        found = empty_sequences(sizes, start, 100)
        fill = np.bincount(found, sizes)
        assert fill.max() <= 100 and fill.min() > 0 and len(found) == 2000
        assert -(-sizes.sum() // 100) <= len(fill) <= start.max() + 1
        if low == 30:  # two or three to a sequence: the order alone packs these badly
            assert len(fill) < start.max() + 1
    assert len(empty_sequences(np.zeros(0, np.int64), np.zeros(0, np.int64), 10)) == 0


def test_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(6)
    texts = ["", None, "one", "the cat " * 700, "x y" * 64, *(" ".join(rng.choices(["ab", "the", "naïve", "1234"], k=rng.randrange(120))) for _ in range(150))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    packed = pack_pieces(cut_documents(docs, path, capacity=64), capacity=64, block=20)
    got = packed.collect()
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    pieces, places = {}, {}
    for r in got:
        assert len(r.ids) == r.length <= 64 and (r.piece == 0 or r.length == 64)
        assert r.ids == want[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault((r.doc_id, r.piece), []).append(r.start)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in got) == sum(len(want[i]) for i, _, _ in rows)
    assert len(pieces[3, 0]) == 2 and len(pieces[0, 0]) == 1
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    narrow = cut_documents(docs, path, capacity=64, with_ids=False)
    assert "ids" not in narrow.columns and narrow.agg(F.sum("length")).first()[0] == sum(r.length for r in got)
    assert pack_pieces(cut_documents(docs.limit(0), path)).count() == 0
