"""Edge cases of the procedures on small tables built here (made-up names)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotmart.functions.money import commission_of, exact_mean
from slotmart.operators import booking, orders
from slotmart.schemas import CALL_LOG, spec

D = Decimal
AT = dt.datetime(2025, 9, 6, 10)


def table(spark, name, rows):
    return spark.createDataFrame(rows, spec(name).schema)


def calls(spark, rows):
    out = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in CALL_LOG.schema.fields}
        base.update(CallID=i, CalledAt=AT + dt.timedelta(minutes=i), CallType="x")
        base["ReceivedAt"] = base["CalledAt"]
        base.update(r)
        out.append(tuple(base[f.name] for f in CALL_LOG.schema.fields))
    return spark.createDataFrame(out, CALL_LOG.schema)


def clinic_db(spark, slots, patients=(1, 2)):
    return {
        "patients": table(spark, "patients", [(p, f"P{p}", dt.date(1990, 1, 1), None, None) for p in patients]),
        "doctors": table(spark, "doctors", [(1, "Doc", None)]),
        "treatment_types": table(spark, "treatment_types", [(1, "Scan", D("10.00"))]),
        "doctor_slots": table(spark, "doctor_slots", slots),
        "appointments": table(spark, "appointments", []),
        "treatments": table(spark, "treatments", []),
    }


def test_exact_means_round_half_up(spark):
    df = spark.createDataFrame([(19, 5), (201, 200)], "s long, n long")
    got = [tuple(r) for r in df.select(exact_mean(F.col("s"), F.col("n"), 1), exact_mean(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [(D("3.8"), D("3.80")), (D("1.0"), D("1.01"))]
    four = spark.createDataFrame([(17, 4)], "s long, n long")
    assert tuple(four.select(exact_mean(F.col("s"), F.col("n"), 1), exact_mean(F.col("s"), F.col("n"), 2)).first()) == (D("4.3"), D("4.25"))
    zero = spark.createDataFrame([(0, 0)], "s long, n long").select(exact_mean(F.col("s"), F.col("n"), 1)).first()[0]
    assert zero is None


def test_commission_rounds_to_cents(spark):
    df = spark.createDataFrame([(D("0.25"),), (D("0.00"),)], "t decimal(12,2)")
    assert [r[0] for r in df.select(commission_of(F.col("t"))).collect()] == [D("0.03"), D("0.00")]


def test_slots_go_lowest_first_and_third_call_finds_none(spark):
    db = clinic_db(spark, [(9, 1, AT, False), (7, 1, AT, False), (8, 1, AT, True)])
    c = calls(spark, [dict(PatientID=1, DoctorID=1, AppointmentDate=AT) for _ in range(3)])
    for atomic in (False, True):
        res = booking.book_appointments(c, db, atomic=atomic)
        got = [(r.Accepted, r.Reason, r.SlotID) for r in res.outcomes.orderBy("CallID").collect()]
        assert got == [(True, None, 7), (True, None, 9), (False, "NO_SLOT", None)]
        slots = {r.AppointmentID: r.SlotID for r in res.new_appointments.collect()}
        assert slots == ({1: 7, 2: 9} if atomic else {1: None, 2: None})


def test_plain_booking_uses_up_the_slot_of_an_unknown_patient(spark):
    db = clinic_db(spark, [(1, 1, AT, False)])
    c = calls(spark, [dict(PatientID=99, DoctorID=1, AppointmentDate=AT),
                      dict(PatientID=1, DoctorID=1, AppointmentDate=AT)])
    plain = [(r.Accepted, r.Reason) for r in booking.book_appointments(c, db).outcomes.orderBy("CallID").collect()]
    assert plain == [(False, "FOREIGN_KEY"), (False, "NO_SLOT")]
    atomic = [(r.Accepted, r.Reason) for r in booking.book_appointments(c, db, atomic=True).outcomes.orderBy("CallID").collect()]
    assert atomic == [(False, "FOREIGN_KEY"), (True, None)]


def test_treatment_costs_that_would_overflow_a_bill_take_no_slot(spark):
    db = clinic_db(spark, [(1, 1, AT, False), (2, 1, AT, False)])
    c = calls(spark, [dict(PatientID=1, DoctorID=1, AppointmentDate=AT, TreatmentTypeID=1,
                           Cost=D("60000000.00")) for _ in range(2)])
    res = booking.book_with_treatment(c, db)
    assert [(r.Reason, r.SlotID) for r in res.outcomes.collect()] == [("OVERFLOW", None)] * 2
    assert {r.IsBooked for r in res.doctor_slots.collect()} == {False}


def test_an_empty_batch_changes_nothing(spark):
    db = {
        "shop_users": table(spark, "shop_users", [(1, "U", None, "Customer")]),
        "products": table(spark, "products", [(1, None, "Thing", D("1.00"), 5, None, None)]),
        "shop_orders": table(spark, "shop_orders", []),
        "order_lines": table(spark, "order_lines", []),
    }
    placed = orders.place_orders(calls(spark, []), db)
    assert placed.outcomes.count() == 0
    assert [tuple(r) for r in placed.products.collect()] == [tuple(r) for r in db["products"].collect()]
