"""The heavy-hitter sketch against exact shares."""

import random

from pyspark.sql import functions as F

from slotmart.operators.sketch import heavy_hitters
from slotmart.plans import reports
from tests.oracle import duck


def test_approx_top_products_error_bounds(spark, sf001):
    got = {r.ProductID: r.Share for r in reports.approx_top_products(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute(
            """
            WITH l AS (SELECT DISTINCT OrderItemID, ProductID, Quantity FROM order_lines
                       WHERE ProductID IS NOT NULL AND Quantity > 0)
            SELECT ProductID, SUM(Quantity) / (SELECT SUM(Quantity) FROM l) FROM l GROUP BY 1
            """
        )
        .fetchall()
    )
    for p, share in exact.items():
        if share >= 0.01:
            assert p in got
        if share < 0.005:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.05 * exact[p]


def test_sketch_small_k_still_within_bound(spark):
    # Made-up skewed stream: item 0 holds a third of the weight.
    rng = random.Random(7)
    rows = [(0, 3)] * 2000 + [(rng.randrange(1, 5000), rng.randrange(1, 4)) for _ in range(12000)]
    df = spark.createDataFrame(rows, "item long, w long").repartition(8)
    k = 50
    got = {r.item: r.Share for r in heavy_hitters(df, "item", "w", 0.0, k).collect()}
    total = sum(w for _, w in rows)
    true0 = sum(w for i, w in rows if i == 0) / total
    assert abs(got[0] - true0) <= 1.0 / (k + 1) + 1e-9
    assert got[0] <= true0 + 1e-12
