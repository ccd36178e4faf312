import datetime as dt
from decimal import Decimal

from slotmart.operators import tables
from slotmart.operators.keys import number_accepted
from slotmart.operators.update import put_rows
from slotmart.schemas import DOCTOR_SLOTS, PAYMENTS, SHOP_ORDERS, TREATMENTS


def test_conform_flags_values_that_do_not_convert(spark):
    raw = spark.createDataFrame(
        [("1", "7", "12.50", "x"), ("2", "oops", "3.1", None), ("3", None, "n/a", "y")],
        "TreatmentID string, AppointmentID string, Cost string, Extra string",
    )
    got = {r.TreatmentID: (r.AppointmentID, r.Cost, r._unconverted)
           for r in tables.conform_schema(raw, TREATMENTS).collect()}
    assert got == {
        1: (7, Decimal("12.50"), []),
        2: (None, Decimal("3.10"), ["AppointmentID"]),
        3: (None, None, ["Cost"]),
    }


def test_defaults_fill_only_omitted_columns(spark):
    as_of = dt.datetime(2025, 9, 6, 12)
    orders = spark.createDataFrame([(1, 5)], "OrderID long, CustomerID long")
    row = tables.apply_defaults(orders, SHOP_ORDERS, as_of).first()
    assert (row.Status, row.OrderDate) == ("Placed", as_of)
    pays = spark.createDataFrame([(1, None)], "PaymentID long, PaymentStatus string")
    assert tables.apply_defaults(pays, PAYMENTS, as_of).first().PaymentStatus is None
    slots = spark.createDataFrame([(1, 2)], "SlotID long, DoctorID long")
    assert tables.apply_defaults(slots, DOCTOR_SLOTS).first().IsBooked is False


def test_assign_link_and_append(spark):
    existing = spark.createDataFrame([(4, 1, None, None)], "OrderID long, CustomerID long, OrderDate timestamp_ntz, Status string")
    new = spark.createDataFrame([(10, 7), (11, 8)], "RequestID long, CustomerID long")
    keyed = tables.assign_keys(new, existing, "OrderID", ["RequestID"])
    assert sorted((r.RequestID, r.OrderID) for r in keyed.collect()) == [(10, 5), (11, 6)]
    lines = spark.createDataFrame([(10, 3), (11, 4)], "RequestID long, ProductID long")
    linked = tables.link_child_keys(lines, keyed, "OrderID")
    assert sorted((r.ProductID, r.OrderID) for r in linked.collect()) == [(3, 5), (4, 6)]
    both = tables.append_rows(existing, keyed.drop("RequestID"), SHOP_ORDERS)
    assert both.count() == 3 and both.columns == SHOP_ORDERS.names


def test_accepted_rows_are_numbered_where_they_are(spark):
    rows = [(7, True), (3, True), (5, False), (4, True), (1, False)]
    df = spark.createDataFrame(rows, "CallID long, Accepted boolean")
    for ranges in (None, 1, 3):
        got = number_accepted(df, ["CallID"], {"OrderID": 10, "LogID": 0}, ranges)
        assert sorted(map(tuple, got.collect())) == [
            (1, False, None, None),
            (3, True, 11, 1),
            (4, True, 12, 2),
            (5, False, None, None),
            (7, True, 13, 3),
        ]
    # Only the offsets of the partitions are looked up, not the calls.
    assert got._jdf.queryExecution().executedPlan().toString().count("Join") <= 2


def test_rows_are_put_in_without_gathering_their_keys(spark):
    table, rows = (spark.createDataFrame(x, "k long, v long") for x in ([(1, 1), (2, 2)], [(2, 5), (3, 3)]))
    got = put_rows(table, rows, "k")
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 5), (3, 3)]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
