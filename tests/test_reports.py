import pytest

from slotmart.operators import sales
from slotmart.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.top_products, reports.TOP_PRODUCTS_SQL, True),
    (reports.verified_purchases, reports.VERIFIED_PURCHASES_SQL, False),
    (reports.vendor_monthly_sales, reports.VENDOR_MONTHLY_SALES_SQL, False),
    (reports.patient_treatment_totals, reports.PATIENT_TREATMENT_TOTALS_SQL, False),
    (reports.free_slot_inventory, reports.FREE_SLOT_INVENTORY_SQL, False),
    (reports.doctor_slot_utilisation, reports.DOCTOR_SLOT_UTILISATION_SQL, False),
    (reports.customer_reorder_rate, reports.CUSTOMER_REORDER_RATE_SQL, False),
    (reports.bought_together, reports.BOUGHT_TOGETHER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql, ordered):
    root = request.getfixturevalue(folder)
    n = assert_same(job(spark, root), sql, root, ordered=ordered)
    assert n > 0


def test_top_products_is_top_five_by_units(spark, sf001):
    rows = reports.top_products(spark, sf001).collect()
    assert len(rows) == 5
    sold = [r.TotalSold for r in rows]
    assert sold == sorted(sold, reverse=True)


def test_the_most_popular_product_is_cut_to_five_before_the_shuffle(spark, sf001):
    plan = reports.bought_together(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reorder_rate_counts_orders_not_copies_and_sorts_no_lines(spark):
    lines = [(1, 1, 7), (1, 1, 7), (2, 1, 7), (3, 1, 8), (4, 2, 8), (5, 3, 8), (6, 4, 9), (7, 2, None), (8, 99, 7)]
    orders = [(1, 10), (2, 10), (3, 11), (4, None)]
    got = sales.customer_reorder_rate(
        spark.createDataFrame(lines, "OrderItemID long, OrderID long, ProductID long"),
        spark.createDataFrame(orders, "OrderID long, CustomerID long"),
    )
    assert sorted((r.CustomerID, r.Products, r.Reordered, str(r.ReorderRate)) for r in got.collect()) == [
        (10, 2, 1, "0.5000"),
        (11, 1, 0, "0.0000"),
    ]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
