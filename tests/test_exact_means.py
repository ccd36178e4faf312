import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotmart.functions.money import exact_mean
from slotmart.operators import care


def test_mean_is_cut_only_once(spark):
    rows = spark.createDataFrame([(3_015_001, 3_000_001), (201, 200), (0, 3), (0, 0), (9, 2)], "total long, n long")
    got = [r[0] for r in rows.select(exact_mean(F.col("total"), F.col("n"), 2)).collect()]
    assert got == [Decimal("1.00"), Decimal("1.01"), Decimal("0.00"), None, Decimal("4.50")]


def test_clinic_reports_on_small_tables(spark):
    # People and visits made up for this test.
    at = dt.datetime(2025, 7, 1, 9)
    patients = spark.createDataFrame([(1, "Ana"), (2, "Bo")], "PatientID long, Name string")
    doctors = spark.createDataFrame([(1, "Dr. Low", "Skin"), (2, "Dr. High", None)], "DoctorID long, Name string, Specialty string")
    visits = spark.createDataFrame(
        [(10, 1, 1, at, "Completed"), (11, 2, 2, at, "Scheduled"), (12, 9, 1, at, "Scheduled"), (13, 2, None, at, None)],
        "AppointmentID long, PatientID long, DoctorID long, AppointmentDate timestamp, Status string",
    )
    got = sorted(map(tuple, care.appointment_details(visits, patients, doctors).collect()))
    assert got == [(10, "Ana", "Dr. Low", "Skin", at, "Completed"), (11, "Bo", "Dr. High", None, at, "Scheduled")]
    kinds = spark.createDataFrame([(5, "Peel")], "TreatmentTypeID long, TreatmentName string")
    given = spark.createDataFrame(
        [(1, 10, 5, 20, "mild"), (2, 11, 5, 30, None), (3, 10, 6, 40, None), (4, 12, 5, 50, None)],
        "TreatmentID long, AppointmentID long, TreatmentTypeID long, Cost int, Notes string",
    )
    got = [tuple(r) for r in care.treatments_by_doctor(given, kinds, visits, patients, doctors, 1).collect()]
    assert got == [("Dr. Low", "Ana", at, "Peel", 20, "mild")]
