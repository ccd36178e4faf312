import hashlib
import math
import random
import re
import zlib
from collections import Counter

from slotmart.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in both]


def _plain(docs, target, percent):
    """The draw one document at a time."""
    own, its = Counter(), Counter()
    for counts, texts in ((own, [t for _, t in docs]), (its, target)):
        for t in texts:
            counts.update(_features(t)[1])
    s, t = own.total() + 10000, its.total() + 10000
    out = []
    for k, text in docs:
        n_words, found = _features(text)
        gains = [math.floor(1000 * math.log((its[b] + 1) * s / ((own[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        out.append([k, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    order = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(order[: percent * len(order) // 100]):
        r[4] = rank + 1
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_draw_equals_one_document_at_a_time(spark):
    rng = random.Random(2)
    words = ["the", "The", "naïve", "日本", "x1", "don't", *(f"w{i}" for i in range(90))]
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", ", ", "\x00"]).join(rng.choices(words, k=rng.randrange(50))) for _ in range(300)]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, " . "), (None, "w1 " * 30), (903, texts[3]), (903, texts[3]), (904, "w1 w2 " * 9000)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100):
        got = resample(frame, wanted, percent=percent)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == _plain(docs, target, percent)
    assert resample(frame.limit(0), wanted).count() == 0
    assert resample(frame, wanted.limit(0)).count() == len(docs)
