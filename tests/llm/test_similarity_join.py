import random
import re

from slotmart.llm.similarity_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(docs):
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(docs):
        least[top(i)] = min(key, least.get(top(i), key))
    return sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(docs))


def test_equals_brute_force(spark):
    # Random texts made up for this test: families of near copies around the threshold, copies, a passage that many share.
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = words(60)
    texts = [None, "", " \n", "a b", "A B", "a b c d e", "a b c d e f", "x" * 100_000]
    for size, copies, change in ((400, 60, 0.02), (90, 30, 0.05), (30, 20, 0.06), (8, 10, 0.1), (2000, 5, 0.03)):
        base = words(size)
        for _ in range(copies):
            texts.append(" ".join(w if rng.random() > change else f"z{rng.random()}" for w in base))
    texts += [" ".join(words(40) + passage + words(rng.randrange(60))) for _ in range(60)]
    texts += texts[20:40]
    keys = rng.sample(range(10_000), len(texts))
    docs = list(zip(keys, texts, strict=True))
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, node int, n int").repartition(4)
    want = brute(docs)
    for rounds in (1, 0):
        assert sorted(map(tuple, similar_documents(table, rounds=rounds).collect())) == want
    assert similar_documents(table.limit(0)).count() == 0
