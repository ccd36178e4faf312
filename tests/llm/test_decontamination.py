import random
import re

from slotmart.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_equals_brute_force(spark):
    # Texts of random words made up for this test, with items planted whole, cut and altered.
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([5, 6, 9, 12, 20, 33, 60, 150, 3, 70])] + [(20, None), (21, ""), (9, "w1 w2 w3 w4 w5")]
    docs = [(0, None, 1), (1, "", 1), (2, items[8][1].upper(), 1)]
    for i, (_, item) in enumerate(items[:10]):
        part = item.split()
        docs.append((10 + i, f"{words(rng.randrange(900))}\n{item.upper()} {words(rng.randrange(90))}", 1))
        docs.append((30 + i, f"{words(200)} {' '.join(part[: int(len(part) * 0.85)])} {words(50)}", 1))
        docs.append((50 + i, f"{words(200)} {' '.join(part[: len(part) // 2])} {words(50)}", 1))
    docs.append((70, words(30_000) + " " + items[4][1], 1))
    docs.append(docs[3])
    want = sorted(
        (d, i, len(a), len(a & b))
        for d, t, _ in docs
        for i, x in items
        if (a := shingles(x)) and len(a & (b := shingles(t))) >= 0.75 * len(a)
    )
    table = spark.createDataFrame(docs, "doc_id long, text string, item int")
    known = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 4):
        got = sorted((r.doc_id, r.item_id, r.item_shingles, r.shared_shingles) for r in find_leaks(table, known, block=block).collect())
        assert got == want and len(got) == 18
    assert find_leaks(table.limit(0), known).count() == 0
    assert find_leaks(table, known.limit(0)).count() == 0
