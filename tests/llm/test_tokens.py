import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from slotmart.llm.chunks import ChunkIds
from slotmart.llm.pieces import encode_pieces, space_cuts, vocabulary
from slotmart.llm.token_files import read_tokens, text_coder, write_tokens

# Texts made up for this test: white space, scripts, control characters and long words.
TEXTS = ["", None, " ", "  two  spaces ", "a\nb\tc\r\n", "▁x ▁", "naïve é 你好 　 \x00 🎉", "the cat sat" * 50, "x" * 5000, "a b\x85c\x1cd", "\n \n  b", "don't 1234 <|endoftext|> </s>", "a <|endoftext|> b", "x<|endoftext|>  y \n<|endoftext|>"]


def _docs(spark):
    rng = random.Random(3)
    more = ["".join(rng.choices("ab the ing,.\n \t▁éß'12", k=rng.randrange(300))) for _ in range(200)]
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS + more + TEXTS[:4])], "doc_id long, text string, ids string")


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary())
    docs = _docs(spark)
    got = {r.doc_id: r for r in encode_pieces(docs, vocabulary()).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "")
        assert got[r.doc_id].ids == ids, r.text
        assert got[r.doc_id].decoded == library.decode(ids)
    assert encode_pieces(docs.limit(0), vocabulary()).count() == 0


def test_token_files(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = _docs(spark)
    got = {r.key: r for r in read_tokens(spark, write_tokens(docs.repartition(5), path)).collect()}
    start = 0
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens) == (start, len(ids)), r.text
        assert got[r.doc_id].ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    twice = docs.where("doc_id in (4, 7)").selectExpr("1L as doc_id", "text")
    assert sorted(r.start for r in read_tokens(spark, write_tokens(twice, path)).collect())[0] == 0
    assert read_tokens(spark, write_tokens(docs.limit(0), path)).count() == 0


def _made_up_words(n):
    return ["".join(w) for w in np.random.default_rng(3).choice(list("abcdefghijklmnop"), (n, 8))]


def test_known_parts_take_little_memory():
    def encode(parts):
        return pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32), np.arange(len(parts), dtype=np.int32))

    texts = pa.array([" " + " ".join(_made_up_words(200_000))])
    ChunkIds(space_cuts, encode)(texts)  # makes the tables that all hashes share
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    coder = ChunkIds(space_cuts, encode)
    (ids,) = coder(texts)
    assert len(ids) == 200_000 and len(set(ids.tolist())) == len(coder.parts)
    del ids
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 100 * len(coder.parts)


def test_parts_around_white_space_of_all_kinds():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, coder = Tokenizer.from_str(definition), text_coder(definition)
    rng = random.Random(5)
    kinds = ["a", "é", ",", "'s", "の", "\U0001f389", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", "\u200b", "<|endoftext|>"]
    texts = ["".join(rng.choices(kinds, k=rng.randrange(12))) for _ in range(5000)]
    for text, ids in zip(texts, coder(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_known_parts_cost_little():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, coder = Tokenizer.from_str(definition), text_coder(definition)
    words = _made_up_words(30_000)
    texts = [" ".join(random.Random(i).sample(words, 1000)) for i in range(200)]
    column = pa.array(texts)
    want = coder(column)

    def seconds(job):
        start = time.process_time()
        assert all(len(a) == len(b) for a, b in zip(job(), want, strict=True))
        return time.process_time() - start

    whole = min(seconds(lambda: [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]) for _ in range(3))
    assert min(seconds(lambda: coder(column)) for _ in range(3)) < whole / 9
