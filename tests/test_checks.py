import pytest
from pyspark.sql import Row

from slotmart.operators import quality as Q
from slotmart.plans import checks
from tests.oracle import assert_same

CASES = [
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (checks.check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL),
    (checks.check_enum, checks.CHECK_ENUM_SQL),
    (checks.check_range, checks.CHECK_RANGE_SQL),
    (checks.check_capacity, checks.CHECK_CAPACITY_SQL),
    (checks.validate_calls, checks.VALIDATE_CALLS_SQL),
    (checks.quarantine, checks.QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_unique_folds_case_and_accents(spark):
    # Made-up e-mail values for the test.
    rows = [
        Row(UserID=1, Email="rené@x"),
        Row(UserID=2, Email="RENE@x"),
        Row(UserID=3, Email=None),
        Row(UserID=4, Email=None),
        Row(UserID=5, Email="rene@x "),
        Row(UserID=0, Email="Straße@x"),
        Row(UserID=7, Email="STRASSE@X"),
    ]
    df = spark.createDataFrame(rows, "UserID long, Email string")
    got = {(r.RowKey, r.KeptBy) for r in Q.unique_clashes(df, "shop_users", "UserID", "Email", True).collect()}
    assert got == {(2, 1), (7, 0)}


def test_unique_brute_force(spark, odd):
    from slotmart.functions.text import _fold_one
    from slotmart.sources.tables import read_table

    users = read_table(spark, odd, "shop_users").select("UserID", "Email").collect()
    seen = {}
    for r in sorted(users, key=lambda r: r.UserID):
        k = _fold_one(r.Email)
        if k is not None:
            seen.setdefault(k, []).append(r.UserID)
    want = {(u, ids[0]) for ids in seen.values() for u in ids[1:]}
    got = checks.check_unique(spark, odd).where("TableName = 'shop_users'").collect()
    assert {(r.RowKey, r.KeptBy) for r in got} == want


def test_primary_key_copies_and_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e")],
        "k long, v string",
    )
    got = {(r.RowKey, r.Rows, r.Identical) for r in Q.check_primary_key(df, "t", "k").collect()}
    assert got == {(1, 2, True), (2, 2, False), (None, 1, True)}


def test_orphans_keep_no_table_of_parents_or_children(spark):
    child = spark.createDataFrame([(1, 5), (2, 6), (3, None), (4, 7)], "OrderItemID long, ProductID long")
    parent = spark.createDataFrame([(5,), (5,), (7,), (None,)], "ProductID long")
    got = Q.orphans(child, "order_lines", "OrderItemID", "ProductID", parent, "ProductID")
    assert [tuple(r) for r in got.collect()] == [("order_lines", 2, "ProductID", "6")]
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
