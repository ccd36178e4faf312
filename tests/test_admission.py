"""Admission over many partitions against one request at a time."""

import random

import pytest

from slotmart.operators.admission import admit_in_order


def _one_at_a_time(rows, deductions):
    stock, out = {}, []
    for k, i, q, rej, start in sorted(rows, key=lambda r: r[1]):
        s = stock.setdefault(k, start)
        if s is not None and q is not None and s < q:
            reason = "INSUFFICIENT_STOCK"
        else:
            reason = rej
            if rej is None and s is not None:
                s = stock[k] = None if q is None else s - deductions * q
        out.append((i, reason is None, reason, s))
    return sorted(out)


@pytest.fixture
def many_partitions(spark):
    """Small inputs keep all their partitions, so that a key spans many."""
    own = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


# Quantities made up for the test, with the share of missing ones and the hot key's stock.
MIXES = {
    "runs out part way": (range(0, 9), 0, 2500),
    "never runs out": (range(1, 4), 0, 10**6),
    "nothing from the start": (range(1, 9), 0, 0),
    "restocked": ([-40, -3, 0, 1, 2, 5, 30, 5000], 0, 50),
    "huge and small": ([1, 2, 2**31 - 1], 0, 700),
    "a quantity is missing": (range(1, 9), 0.0004, 9000),
}


@pytest.mark.parametrize("mix", MIXES)
@pytest.mark.parametrize("deductions", [1, 2])
def test_decisions_equal_one_request_at_a_time(spark, many_partitions, mix, deductions):
    quantities, missing, hot_stock = MIXES[mix]
    rng = random.Random(deductions)
    stock = {k: rng.choice([None, *range(-5, 60)]) for k in range(40)} | {1: hot_stock, None: None}
    rows = []
    for i in range(3000):
        k = 1 if i % 3 else rng.choice([None, *range(2, 40)])
        q = None if rng.random() < missing else rng.choice(quantities)
        rows.append((k, i, q, "FOREIGN_KEY" if rng.random() < 0.05 else None, stock[k]))
    df = spark.createDataFrame(rows, "k long, CallID long, q int, Reject string, StartStock int")
    got = admit_in_order(df, "k", ["CallID"], "q", deductions=deductions, wide=True)
    assert got.columns == [*df.columns, "Accepted", "Reason", "StockAfter"]
    decided = sorted((r.CallID, r.Accepted, r.Reason, r.StockAfter) for r in got.collect())
    assert decided == _one_at_a_time(rows, deductions)


def test_no_requests(spark):
    none = spark.createDataFrame([], "k long, CallID long, Quantity int, Reject string, StartStock int")
    assert admit_in_order(none, "k", ["CallID"]).count() == 0
