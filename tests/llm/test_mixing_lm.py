import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slotmart.llm.mixing_lm import ANSWER, LENGTH, NODE, RANK, Runs, Stream, read_runs, score_split, score_texts, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_decisions_name_each_byte():
    paths = {tuple(zip(NODE[b, : LENGTH[b]].tolist(), ANSWER[b, : LENGTH[b]].tolist(), strict=True)) for b in range(256)}
    assert len(paths) == 256
    # Below every node both answers lead to bytes, so the costs of all bytes are those of a distribution.
    assert math.isclose(sum(2.0 ** -int(n) for n in LENGTH), 1, abs_tol=0.13)


def test_stream():
    s = Stream(pa.array(["The  cat\n", "", None, " é"]))
    assert s.data.tobytes() == "the cat \n\n\né \n".encode()
    alone = Stream(pa.array([" é"]))
    for k in alone.contexts:
        assert np.array_equal(alone.contexts[k], s.contexts[k][s.rows[3] :])


def told(known, asked):
    """The log-odds for runs, by what is known of them and their neighbours, and where each run's begin."""
    every = Runs(*(np.concatenate((getattr(known, c), getattr(asked, c))) for c in ("context", "run")), np.append(known.counts, 0 * asked.counts))
    return asked.odds(*every.answer(every.which[len(known.run) :], asked.shared(), every.changes()))


def plain_odds(left, b):
    """The log-odds of each decision of byte b, where ``left`` counts the bytes that followed."""
    for d in range(LENGTH[b]):
        total = sum(left.values())
        left = {x: n for x, n in left.items() if LENGTH[x] > d and (NODE[x, d], ANSWER[x, d]) == (NODE[b, d], ANSWER[b, d])}
        same = sum(left.values())
        yield math.log((same + 0.1) / (total - same + 0.1))


def test_odds_equal_plain_counting():
    # Made-up contexts, each followed by few or many different bytes; counts of an entry can come in several pieces.
    rng = np.random.default_rng(3)
    byte = np.concatenate((rng.integers(0, 256, 300), rng.choice(list(b" etaz"), 700)))
    context = rng.integers(0, 60, 1000).astype(np.uint64)
    counts = rng.integers(1, 5, 1000).astype(np.uint32)
    followed = Counter()
    for c, b, n in zip(context.tolist(), byte.tolist(), counts.tolist(), strict=True):
        followed[c, b] += n
    asked = [(c, b) for c in range(62) for b in sorted(range(256), key=lambda b: RANK[b])]
    want = [x for c, b in asked for x in plain_odds({y: n for (k, y), n in followed.items() if k == c}, b)]
    known = Runs(context, RANK[byte].astype(np.uint64) << np.uint64(56), counts)
    keys = Runs(*(np.array(x, np.uint64) for x in zip(*((c, int(RANK[b]) << 56) for c, b in asked), strict=True)), np.zeros(len(asked), int))
    odds, first = told(known, keys)
    assert np.array_equal(np.concatenate([odds[f : f + LENGTH[b]] for f, (_, b) in zip(first, asked, strict=True)]), np.array(want, np.float16))
    assert not told(Runs(context[:0], context[:0], counts[:0]), keys)[0].any()


def test_runs_give_the_odds_of_single_bytes():
    # Made-up words of up to 20 letters that often begin alike.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abé."), n)) for n in rng.integers(1, 21, 60)] + ["a", "ab", "abc"]
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 90, 200)]
    learned, asked = Stream(pa.array(texts[:3])), Stream(pa.array(texts))
    busy = np.append(learned.words.hashes[:9], np.uint64(0))
    runs, kinds = asked.runs(busy, np.ones(4, bool))
    odds, first = told(learned.runs(busy, np.ones(3, bool))[0], runs)
    for (begins, which), known, contexts in zip(kinds, learned.contexts.values(), asked.contexts.values(), strict=True):
        followed = {}
        for c, b in zip(known.tolist(), learned.data.tolist(), strict=True):
            followed.setdefault(c, Counter())[b] += 1
        begins = list(range(len(asked.data))) if begins is None else begins.tolist()
        for a, b, w in zip(begins, [*begins[1:], len(asked.data)], which.tolist(), strict=True):
            want = [x for i in range(a, b) for x in plain_odds(followed.get(int(contexts[i]), {}), asked.data[i])]
            assert np.array_equal(odds[first[w] : first[w] + len(want)], np.array(want, np.float16))


def test_counts_and_held_out_scores(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 200_000), (-2, "")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd).withColumn("n_tokens", F.lit(0))
    away = F.col("doc_id") % 7 == 2
    rows = docs.collect()
    known = Counter(t for r in rows if r.doc_id % 7 != 2 or r.doc_id < 0 for t in tokens(r.text))
    total = sum(known.values())
    model = train(docs.where(~away))
    want = sorted(
        (r.doc_id, len(t), sum(x in known for x in t), sum(math.log10((known[x] + 1) / (total + len(known) + 1)) for x in t))
        for r in rows
        for t in [tokens(r.text)]
    )
    for common in (0, 500):
        got = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score, r.train_tokens) for r in score_texts(docs, model, common=common).collect())
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(math.isclose(g[3], w[3], rel_tol=1e-9) and g[5] == total and g[4] <= 0 for g, w in zip(got, want, strict=True))
    # Better by far than bytes without context.
    fresh = [r for r in rows if r.doc_id >= 0 and r.doc_id % 7 == 2]
    data = "".join(" ".join(tokens(r.text)[:-1]) + " \n" for r in fresh).encode()
    entropy = sum(n * math.log10(len(data) / n) for n in Counter(data).values())
    assert sum(g[4] for g in got if g[0] >= 0 and g[0] % 7 == 2) > -0.65 * entropy
    empty = train(docs.limit(0))
    assert score_texts(docs.limit(0), empty).count() == 0
    assert [r.n_known for r in score_texts(docs.where("doc_id = 5"), empty).collect()] == [0]


def test_contexts_keep_their_own_counts(spark):
    # Made-up words: every pair occurs once, and each second word follows from the first.
    rng = np.random.default_rng(5)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (120_000, 7))]
    docs = spark.createDataFrame([(i, " ".join(words[i : i + 2000])) for i in range(0, len(words), 2000)], "doc_id long, text string")
    model = train(docs)
    got = Counter()
    for r in model.contexts.collect():
        for c, run, n in zip(*(x.tolist() for x in read_runs(r.contexts, r.sizes, r.runs, r.counts)), strict=True):
            got[c, run] += n
    data = Stream(pa.array([r.text for r in docs.collect()]))
    runs, kinds = data.runs(model.busy, np.ones(docs.count(), bool))
    want, size = Counter(), 0
    rank = bytes(RANK[data.data].tolist())
    for (begins, which), contexts in zip(kinds, data.contexts.values(), strict=True):
        begins = list(range(len(rank))) if begins is None else begins.tolist()
        for a, b, c in zip(begins, [*begins[1:], len(rank)], runs.context[which].tolist(), strict=True):
            want[c, int.from_bytes(rank[a:b].ljust(8, b"\0"), "big")] += 1
        size += len(np.unique(contexts[begins]))
    assert got == want and len({c for c, _ in got}) == size
    # Texts seen in training are known by their pairs of words, however many there are.
    assert max(r.bits_per_byte for r in score_texts(docs, model).collect()) < 1.1


def test_counts_take_little_room(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(docs)
    stored = model.contexts.select(sum(F.octet_length(c) for c, kind in model.contexts.dtypes if kind == "binary").alias("n")).agg(F.sum("n")).first()[0]
    assert stored < 2 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_split_equals_training_apart(spark):
    # Made-up texts with repeated and missing ids and texts.
    rows = [(i % 40 or None, None if i % 9 == 0 else f"the cat {i % 7} sat on the mat " * (i % 5)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.coalesce(F.col("doc_id") % 3 != 1, F.lit(True))
    apart = score_texts(docs, train(docs.where(learn)))
    assert sorted(map(str, score_split(docs, learn).collect())) == sorted(map(str, apart.collect()))
    assert score_split(docs.limit(0), learn).count() == 0
