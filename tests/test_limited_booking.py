"""Bookings under a bill limit, on small tables made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotmart.operators import limited_booking
from slotmart.plans import replay
from slotmart.schemas import CALL_LOG, spec
from tests.replay_model import clinic

DAY = dt.datetime(2025, 9, 6, 8)
PATIENTS = 26


def chain():
    """Every patient's first booking, if it gets its place, rules out the second, which leaves the next patient a place."""
    for i in range(1, PATIENTS + 1):
        for place in (i, i + 1):
            yield "book_with_treatment", i, place, Decimal("60000000.00")


def mixed():
    pick = random.Random(5)
    for _ in range(150):
        kind = pick.choice(["book_appointment", "book_with_treatment", "book_with_treatment", "generate_bill"])
        yield kind, pick.randint(1, 9), pick.randint(1, 12), Decimal(pick.choice([0, 900, 30_000_000, 45_000_000, 99_999_999]))


def write_tables(spark, folder, made, places):
    made = [
        dict(CallID=i, CalledAt=DAY + dt.timedelta(seconds=i), CallType=kind, PatientID=p, DoctorID=at, AppointmentDate=DAY, TreatmentTypeID=1, Cost=cost)
        for i, (kind, p, at, cost) in enumerate(made, start=1)
    ]
    rows = {
        "patients": [(i, f"Patient {i}", None, "Male", None) for i in range(1, PATIENTS + 1)],
        "doctors": [(i, f"Doctor {i}", "General") for i in range(1, PATIENTS + 2)],
        "treatment_types": [(1, "ECG", Decimal("500.00"))],
        "doctor_slots": [(i, i // places + 1, DAY, False) for i in range(places * (PATIENTS + 1))],
        "appointments": [],
        "treatments": [],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, spec(name).schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    calls = [tuple(c.get(f.name, c["CalledAt"] if f.name == "ReceivedAt" else None) for f in CALL_LOG.schema.fields) for c in made]
    spark.createDataFrame(calls, CALL_LOG.schema).coalesce(1).write.parquet(f"{folder}/call_log.parquet")
    return made


@pytest.mark.parametrize(("made", "places"), [(chain, 1), (mixed, 3)])
def test_replay_equals_calls_one_at_a_time(spark, tmp_path, monkeypatch, made, places):
    root, work = str(tmp_path), []
    write_tables(spark, root, list(made()), places)
    rounds = limited_booking._rounds

    def counted(*args):
        for done in rounds(*args):
            work.append(done.count())
            yield done

    monkeypatch.setattr(limited_booking, "_rounds", counted)
    got = {
        r.CallID: (r.CallType, r.Accepted, r.Reason, r.SlotID, r.AppointmentID, r.TreatmentID, r.BillID)
        for r in replay.clinic_call_replay(spark, root).collect()
    }
    want = clinic(root)
    assert got == want
    assert "OVERFLOW" in {r[2] for r in want.values()}
    if made is chain:
        assert len(work) >= PATIENTS - 1
        assert work[0] == 2 * PATIENTS and max(work[1:]) <= 4


def test_calls_without_a_tight_limit_are_matched_once(spark):
    seekers = spark.range(4).select(
        F.col("id").alias("CallID"), F.lit(DAY).cast("timestamp_ntz").alias("CalledAt"), F.lit(1).cast("long").alias("DoctorID"),
        F.lit(DAY).cast("timestamp_ntz").alias("AppointmentDate"), F.lit(1).cast("long").alias("PatientID"),
        F.lit(25).cast("long").alias("Cents"), F.lit(100).cast("long").alias("Room"),
    )
    assert limited_booking.contested_calls(seekers) is None
    assert limited_booking.contested_calls(seekers.withColumn("Room", F.lit(99).cast("long"))).count() == 4
