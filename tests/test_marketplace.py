import pytest

from slotmart.plans import marketplace as M
from tests.oracle import assert_same

CASES = [
    (M.place_orders, M.PLACE_ORDERS_SQL, False),
    (M.place_orders_single_deduction, M.PLACE_ORDERS_SINGLE_DEDUCTION_SQL, False),
    (M.oversold_products, M.OVERSOLD_PRODUCTS_SQL, False),
    (M.place_orders_with_audit, M.PLACE_ORDERS_WITH_AUDIT_SQL, False),
    (M.record_payments, M.RECORD_PAYMENTS_SQL, False),
    (M.top_customers, M.TOP_CUSTOMERS_SQL, True),
    (M.top_customers_distinct_orders, M.TOP_CUSTOMERS_DISTINCT_ORDERS_SQL, True),
    (M.order_balances, M.ORDER_BALANCES_SQL, False),
    (M.calculate_commissions, M.CALCULATE_COMMISSIONS_SQL, False),
    (M.vendor_monthly_commissions, M.VENDOR_MONTHLY_COMMISSIONS_SQL, True),
    (M.add_reviews, M.ADD_REVIEWS_SQL, False),
    (M.refresh_avg_rating, M.REFRESH_AVG_RATING_SQL, False),
    (M.product_ratings, M.PRODUCT_RATINGS_SQL, True),
    (M.add_reviews_with_audit, M.ADD_REVIEWS_WITH_AUDIT_SQL, False),
    (M.deduct_stock, M.DEDUCT_STOCK_SQL, False),
    (M.audit_product_updates, M.AUDIT_PRODUCT_UPDATES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_marketplace_job_matches_sql(spark, request, folder, job, sql, ordered):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), sql, root, ordered=ordered) > 0
