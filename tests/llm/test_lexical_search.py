import math
import random
import re
from collections import Counter

import numpy as np

from slotmart.llm.lexical_search import ImpactTree, search_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(docs, items, top):
    """Scores every text for every item."""
    terms = [(k, Counter(_terms(t))) for k, t in docs]
    n_texts, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scored = []
        for k, c in terms:
            m = 75 + 25 * c.total() * n_texts // total
            score = 0
            for t in _terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1)))
                    score += w * (1000000000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, k is None, k or 0))
        out += [(item, r + 1, None if none else k, -s) for r, (s, none, k) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


def test_the_tree_gives_every_cell_and_the_best_columns():
    rng = np.random.default_rng(1)
    grid = np.where(rng.random((37, 300)) < 0.1, rng.integers(1, 50, (37, 300)), 0)
    tree = ImpactTree(*np.nonzero(grid), grid[np.nonzero(grid)])
    for _ in range(30):
        rows = rng.choice(37, 6, replace=False)
        weights = rng.integers(0, 9, 6)
        column, score = tree.best(rows, weights, 5, 1)
        want = weights @ grid[rows]
        assert (want[column] == score).all()
        assert sorted(score)[::-1][:5] == [s for s in sorted(want)[::-1][:5] if s > 0]
        assert set(column) >= {c for c in range(300) if want[c] > 0 and want[c] >= sorted(want)[-5]}


def test_search_equals_scoring_every_text(spark):
    rng = random.Random(5)
    words = ["the", "The", "naïve", "日本", "x1", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) + rng.choice(["", ".", "\n-"]) for _ in range(400)]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "!!"), (None, texts[3]), (903, texts[3]), (903, texts[3]), (904, "w1 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)] + [(50, None), (51, ""), (52, "unseen"), (1, "w5, w5 w6"), (None, texts[3])]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for block in (2000, 5):
        got = search_texts(frame, asked, 7, block=block).select("item_id", "rank", "doc_id", "score").collect()
        assert sorted((tuple(r) for r in got), key=str) == _plain(docs, items, 7)
    assert search_texts(frame.limit(0), asked).count() == search_texts(frame, asked.limit(0)).count() == 0
