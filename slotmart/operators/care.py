"""Clinic reports over appointments, treatments and slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def appointment_details(
    appointments: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Every appointment with a known patient and doctor, values as stored."""
    return (
        appointments.select("AppointmentID", "PatientID", "DoctorID", "AppointmentDate", "Status")
        .join(patients.select("PatientID", F.col("Name").alias("PatientName")), "PatientID")
        .join(
            doctors.select("DoctorID", F.col("Name").alias("DoctorName"), "Specialty"),
            "DoctorID",
        )
        .select(
            "AppointmentID", "PatientName", "DoctorName", "Specialty", "AppointmentDate", "Status"
        )
    )


def treatments_by_doctor(
    treatments: DataFrame,
    treatment_types: DataFrame,
    appointments: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    doctor_id: int = 1,
) -> DataFrame:
    """Treatments given at one doctor's appointments, any status.

    The doctor filter is applied to appointments and doctors before the joins,
    so it reaches both Parquet scans.
    """
    appts = appointments.where(F.col("DoctorID") == doctor_id).select(
        "AppointmentID", "PatientID", "DoctorID", "AppointmentDate"
    )
    docs = doctors.where(F.col("DoctorID") == doctor_id).select(
        "DoctorID", F.col("Name").alias("DoctorName")
    )
    return (
        treatments.select("AppointmentID", "TreatmentTypeID", "Cost", "Notes")
        .join(appts, "AppointmentID")
        .join(treatment_types.select("TreatmentTypeID", "TreatmentName"), "TreatmentTypeID")
        .join(patients.select("PatientID", F.col("Name").alias("PatientName")), "PatientID")
        .join(docs, "DoctorID")
        .select("DoctorName", "PatientName", "AppointmentDate", "TreatmentName", "Cost", "Notes")
    )


def treatment_costs(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Cost of each treatment with the patient of its appointment.

    Treatments whose appointment is unknown belong to nobody and are dropped.
    """
    return treatments.select("TreatmentID", "AppointmentID", "Cost").join(
        appointments.select("AppointmentID", "PatientID").where(F.col("PatientID").isNotNull()),
        "AppointmentID",
    )


def patient_totals(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """(PatientID, TreatmentCount, TotalCost) for patients with treatments."""
    return (
        treatment_costs(treatments, appointments)
        .groupBy("PatientID")
        .agg(
            F.count(F.lit(1)).alias("TreatmentCount"),
            F.sum("Cost").cast("decimal(20,2)").alias("TotalCost"),
        )
    )


def patient_treatment_totals(
    patients: DataFrame, appointments: DataFrame, treatments: DataFrame
) -> DataFrame:
    """All-time treatment count and cost for every patient, zero when none."""
    totals = patient_totals(treatments, appointments)
    return patients.select("PatientID").join(totals, "PatientID", "left").select(
        "PatientID",
        F.coalesce("TreatmentCount", F.lit(0)).cast("long").alias("TreatmentCount"),
        F.coalesce("TotalCost", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias(
            "TotalCost"
        ),
    )


def billing_per_patient(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Total billed per patient over all bills, 0.00 for patients without bills."""
    billed = bills.groupBy("PatientID").agg(F.sum("TotalAmount").alias("_sum"))
    return patients.select("PatientID", F.col("Name").alias("PatientName")).join(
        billed, "PatientID", "left"
    ).select(
        "PatientID",
        "PatientName",
        F.coalesce("_sum", F.lit(0)).cast("decimal(20,2)").alias("TotalBilling"),
    )


def free_slot_inventory(doctor_slots: DataFrame) -> DataFrame:
    """Free places per (doctor, time) and the slot the next booking would take."""
    return (
        doctor_slots.where(F.col("IsBooked") == F.lit(False))
        .groupBy("DoctorID", "SlotTime")
        .agg(F.count(F.lit(1)).alias("FreeSlots"), F.min("SlotID").alias("FirstSlotID"))
    )


def doctor_slot_utilisation(doctor_slots: DataFrame) -> DataFrame:
    """Bookable places per doctor and calendar month, and the share taken.

    A slot counts as taken when IsBooked is true and as free when it is false;
    NULL flags count in neither. Utilisation is taken over all places, rounded
    to four places. One row per (DoctorID, Month) with slots.
    """
    return (
        doctor_slots.where(F.col("SlotTime").isNotNull())
        .groupBy("DoctorID", F.date_format("SlotTime", "yyyy-MM").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("Slots"),
            F.count(F.when(F.col("IsBooked"), F.lit(1))).alias("Booked"),
            F.count(F.when(~F.col("IsBooked"), F.lit(1))).alias("Free"),
        )
        .withColumn(
            "Utilisation",
            F.round(F.col("Booked").cast("decimal(20,0)") / F.col("Slots"), 4).cast("decimal(5,4)"),
        )
    )
