"""The two demo sessions and the stock edge cases, on small tables built here.

Names and texts below are made up for the tests; ids, amounts and times
follow the demo sessions.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotmart.operators import orders
from slotmart.operators.replay import replay_clinic, replay_marketplace
from slotmart.schemas import CALL_LOG, spec

D = Decimal
DAY = dt.datetime(2025, 9, 6)


def table(spark, name, rows):
    return spark.createDataFrame(rows, spec(name).schema)


def calls(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in CALL_LOG.schema.fields}
        base.update(CallID=i, CalledAt=DAY + dt.timedelta(hours=12, seconds=i))
        base["ReceivedAt"] = base["CalledAt"]
        base.update(r)
        full.append(tuple(base[f.name] for f in CALL_LOG.schema.fields))
    return spark.createDataFrame(full, CALL_LOG.schema)


def test_clinic_demo(spark):
    db = {
        "patients": table(spark, "patients", [(i, f"Patient {i}", dt.date(1990, 1, i), "Male", None) for i in (1, 2, 3)]),
        "doctors": table(spark, "doctors", [(i, f"Doctor {i}", "General") for i in (1, 2, 3)]),
        "treatment_types": table(spark, "treatment_types", [
            (1, "ECG", D("500.00")), (2, "Biopsy", D("1500.00")), (3, "Check-up", D("300.00"))]),
        "doctor_slots": table(spark, "doctor_slots", [
            (1, 1, DAY.replace(hour=10), False), (2, 1, DAY.replace(hour=11), False),
            (3, 2, DAY.replace(hour=12), False), (4, 3, DAY.replace(hour=14), False)]),
        "appointments": table(spark, "appointments", []),
        "treatments": table(spark, "treatments", []),
    }
    c = calls(spark, [
        dict(CallType="book_with_treatment", PatientID=1, DoctorID=1,
             AppointmentDate=DAY.replace(hour=10), TreatmentTypeID=1, Cost=D("500.00"),
             Notes="routine check"),
        dict(CallType="generate_bill", PatientID=1),
        dict(CallType="book_appointment", PatientID=2, DoctorID=1, AppointmentDate=DAY.replace(hour=11)),
        dict(CallType="generate_bill", PatientID=2),
    ])
    res = replay_clinic(c, db)
    got = {r.CallID: (r.Accepted, r.SlotID, r.AppointmentID, r.TreatmentID, r.BillID)
           for r in res.outcomes.collect()}
    assert got == {
        1: (True, 1, 1, 1, None),
        2: (True, None, None, None, 1),
        3: (True, 2, 2, None, None),
        4: (True, None, None, None, 2),
    }
    bills = {(r.BillID, r.PatientID, r.TotalAmount, r.PaymentStatus) for r in res.tables["bills"].collect()}
    assert bills == {(1, 1, D("500.00"), "Pending"), (2, 2, D("0.00"), "Pending")}
    booked = {r.SlotID: r.IsBooked for r in res.tables["doctor_slots"].collect()}
    assert booked == {1: True, 2: True, 3: False, 4: False}
    appts = {r.AppointmentID: r.SlotID for r in res.tables["appointments"].collect()}
    assert appts == {1: 1, 2: None}


def _market(spark, stock=100):
    return {
        "shop_users": table(spark, "shop_users", [
            (1, "Customer One", "c1@example.test", "Customer"),
            (2, "Vendor Two", "v2@example.test", "Vendor"),
            (3, "Admin Three", "a3@example.test", "Admin")]),
        "sellers": table(spark, "sellers", [(1, 2, "Vendor Co", D("4.5"))]),
        "products": table(spark, "products", [
            (1, 1, "Mouse", D("250.00"), stock, "Electronics", D("4.5")),
            (2, 1, "Speaker", D("800.00"), 50, "Electronics", D("4.3")),
            (3, 1, "Cable", D("150.00"), 200, "Accessories", D("4.2"))]),
        "shop_orders": table(spark, "shop_orders", []),
        "order_lines": table(spark, "order_lines", []),
    }


def test_marketplace_demo(spark):
    db = _market(spark)
    c = calls(spark, [
        dict(CallType="place_order", CustomerID=1, ProductID=1, Quantity=2),
        dict(CallType="add_payment", OrderCallID=1, Amount=D("500.00"), Method="Card",
             PaymentStatus="Completed"),
        dict(CallType="add_review", CustomerID=1, ProductID=1, Rating=5, Comment="works well"),
        dict(CallType="calculate_commission", VendorID=1, Month="2025-09"),
    ])
    res = replay_marketplace(c, db)
    assert all(r.Accepted for r in res.outcomes.collect())
    stock = {r.ProductID: (r.StockQty, r.AvgRating) for r in res.tables["products"].collect()}
    assert stock == {1: (96, D("5.0")), 2: (50, D("4.3")), 3: (200, D("4.2"))}
    (pay,) = res.tables["payments"].collect()
    assert (pay.PaymentID, pay.OrderID, pay.Amount) == (1, 1, D("500.00"))
    (comm,) = res.tables["commissions"].collect()
    assert (comm.TotalSales, comm.CommissionAmount) == (D("500.00"), D("50.00"))
    (line,) = res.tables["order_lines"].collect()
    assert (line.OrderItemID, line.OrderID, line.Quantity, line.ItemPrice) == (1, 1, 2, D("250.00"))


def test_skip_then_accept_and_double_deduction(spark):
    db = _market(spark, stock=5)
    four_three_one = calls(spark, [
        dict(CallType="place_order", CustomerID=1, ProductID=1, Quantity=q) for q in (4, 3, 1)
    ])
    once = orders.place_orders(four_three_one, db, deductions=1)
    got = [r.Accepted for r in once.outcomes.orderBy("CallID").collect()]
    assert got == [True, False, True]
    assert once.products.where("ProductID = 1").first().StockQty == 0
    four_one = calls(spark, [
        dict(CallType="place_order", CustomerID=1, ProductID=1, Quantity=q) for q in (4, 1)
    ])
    twice = orders.place_orders(four_one, db, deductions=2)
    assert [r.Accepted for r in twice.outcomes.orderBy("CallID").collect()] == [True, False]
    assert twice.products.where("ProductID = 1").first().StockQty == -3
    single = orders.place_orders(four_one, db, deductions=1)
    assert [r.Accepted for r in single.outcomes.orderBy("CallID").collect()] == [True, True]


def test_null_stock_and_negative_quantity(spark):
    db = _market(spark)
    db["products"] = db["products"].withColumn(
        "StockQty", F.when(F.col("ProductID") == 2, F.lit(None)).otherwise(F.col("StockQty"))
    )
    c = calls(spark, [
        dict(CallType="place_order", CustomerID=1, ProductID=2, Quantity=9),
        dict(CallType="place_order", CustomerID=1, ProductID=3, Quantity=-2),
        dict(CallType="place_order", CustomerID=1, ProductID=99, Quantity=1),
    ])
    res = orders.place_orders(c, db, deductions=1)
    got = {r.CallID: (r.Accepted, r.Reason, r.StockAfter) for r in res.outcomes.collect()}
    assert got == {1: (True, None, None), 2: (True, None, 202), 3: (False, "FOREIGN_KEY", None)}
    assert res.new_orders.count() == 2
