"""Clinic procedures as set operators over a batch of calls.

Each call in call order takes the free slot with the lowest SlotID at its
doctor and exact time. Because every slot-seeking call takes exactly one slot
when one is left, the k-th seeking call at a (doctor, time) gets the k-th free
slot there: calls and free slots are ranked inside their group and joined on
the rank. The ranks come from ``rank_within``, which range-partitions instead
of putting a hot doctor's group in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.functions.money import fits_money, money_text
from slotmart.functions.text import over_capacity
from slotmart.operators import care
from slotmart.operators.keys import number_rows, rank_within, stable
from slotmart.operators.quality import CAPACITY, FOREIGN_KEY, NOT_NULL, OVERFLOW
from slotmart.operators.update import flag_known, flag_referenced
from slotmart.schemas import TREATMENTS
from slotmart.sources.calls import CALL_ORDER

NO_SLOT = "NO_SLOT"
BOOKED = "Appointment successfully booked."
NO_SLOT_MESSAGE = "No available slot for the doctor at the specified time."
BOOKED_WITH_TREATMENT = "Appointment and treatment successfully booked."
ROLLED_BACK = "Transaction failed. Changes have been rolled back."
BILL_MESSAGE = "Bill generated with total amount: ₹"


def _in_turn(seekers: DataFrame, order: list[str], places: DataFrame, place_order: list) -> DataFrame:
    """Seekers with the ``SlotID`` each gets: the k-th seeker at a (doctor, time) takes the k-th place there.

    Both sides have DoctorID and ``_t``. Places nobody asks for are not ranked.
    SlotID is NULL when no place is left.
    """
    at = ["DoctorID", "_t"]
    wanted = seekers.select(*at).where(F.col("DoctorID").isNotNull() & F.col("_t").isNotNull()).distinct()
    ranked_seekers = rank_within(seekers, at, order, "_r")
    ranked_places = rank_within(places.join(wanted, at, "left_semi"), at, place_order, "_r")
    return ranked_seekers.join(ranked_places.select(*at, "_r", "SlotID"), [*at, "_r"], "left")


def match_slots(seekers: DataFrame, slots: DataFrame) -> DataFrame:
    """(CallID, SlotID) for each seeking call; SlotID NULL when none is left.

    ``seekers`` has CallID, CalledAt, DoctorID, AppointmentDate. Only free slots
    count (IsBooked false; NULL is never free).
    """
    calls = seekers.select("CallID", "CalledAt", "DoctorID", F.col("AppointmentDate").alias("_t"))
    free = slots.where(F.col("IsBooked") == F.lit(False)).select("SlotID", "DoctorID", F.col("SlotTime").alias("_t"))
    return _in_turn(calls, list(CALL_ORDER), free, ["SlotID"]).select("CallID", "SlotID")


def backfill_slots(appointments: DataFrame, slots: DataFrame) -> DataFrame:
    """(AppointmentID, SlotID) for each appointment without a slot; SlotID NULL when no place is left.

    Appointments take the open places of their doctor and time in the order of
    their ids. A place is open if no appointment names it. Places marked as
    booked go first, since a booking marks its place, then all others; within
    each, the lowest SlotID.
    """
    missing = appointments.where(F.col("SlotID").isNull()).select(
        "AppointmentID", "DoctorID", F.col("AppointmentDate").alias("_t")
    )
    held = appointments.select("SlotID").where(F.col("SlotID").isNotNull()).distinct()
    places = slots.join(held, "SlotID", "left_anti").select(
        "SlotID", "DoctorID", F.col("SlotTime").alias("_t"), (~F.coalesce("IsBooked", F.lit(False))).alias("_unmarked")
    )
    return _in_turn(missing, ["AppointmentID"], places, ["_unmarked", "SlotID"]).select("AppointmentID", "SlotID")


def book_slots_taken(slots: DataFrame, taken: DataFrame) -> DataFrame:
    """New version of doctor_slots with the taken slots booked."""
    return flag_referenced(slots, "SlotID", taken, "SlotID", "IsBooked")


@dataclass
class BookingResult:
    outcomes: DataFrame
    doctor_slots: DataFrame
    new_appointments: DataFrame


def book_appointments(
    calls: DataFrame,
    db: dict[str, DataFrame],
    atomic: bool = False,
    key_base: int | None = None,
) -> BookingResult:
    """Plain booking calls, one at a time in call order.

    By default a call takes its slot before the patient and doctor are
    checked, so a rejected call can still use up a slot and the appointment
    records no SlotID. With ``atomic`` a call with a missing or unknown
    patient or doctor takes no slot, and appointments record their slot.
    """
    c = calls.select("CallID", "CalledAt", "PatientID", "DoctorID", "AppointmentDate")
    c = flag_known(c, db["patients"], "PatientID", "PatientID", "_pk")
    c = flag_known(c, db["doctors"], "DoctorID", "DoctorID", "_dk")
    invalid = (
        F.when(F.col("PatientID").isNull() | F.col("DoctorID").isNull(), F.lit(NOT_NULL))
        .when(~F.col("_pk") | ~F.col("_dk"), F.lit(FOREIGN_KEY))
    )
    c = stable(c.withColumn("_invalid", invalid))
    seekers = c.where(F.col("_invalid").isNull()) if atomic else c
    matched = match_slots(seekers, db["doctor_slots"])
    c = c.join(matched, "CallID", "left")
    if atomic:
        reason = F.coalesce(F.col("_invalid"), F.when(F.col("SlotID").isNull(), F.lit(NO_SLOT)))
    else:
        reason = F.when(F.col("SlotID").isNull(), F.lit(NO_SLOT)).otherwise(F.col("_invalid"))
    c = c.withColumn("Reason", reason).withColumn("Accepted", F.col("Reason").isNull())
    base = key_base
    if base is None:
        base = db["appointments"].agg(F.max("AppointmentID")).first()[0] or 0
    accepted = number_rows(
        c.where("Accepted").select("CallID", "CalledAt"), list(CALL_ORDER), "AppointmentID", base
    ).select("CallID", "AppointmentID")
    decided = stable(c.join(accepted, "CallID", "left"))
    outcomes = decided.select(
        "CallID",
        "Accepted",
        "Reason",
        F.when(F.col("Accepted"), F.lit(BOOKED))
        .when(F.col("Reason") == NO_SLOT, F.lit(NO_SLOT_MESSAGE))
        .alias("Message"),
        "SlotID",
        "AppointmentID",
    )
    new_appointments = decided.where("Accepted").select(
        "AppointmentID",
        "PatientID",
        "DoctorID",
        "AppointmentDate",
        F.lit("Scheduled").alias("Status"),
        (F.col("SlotID") if atomic else F.lit(None).cast("long")).alias("SlotID"),
    )
    return BookingResult(
        outcomes=outcomes,
        doctor_slots=book_slots_taken(db["doctor_slots"], decided),
        new_appointments=new_appointments,
    )


@dataclass
class TreatmentBookingResult:
    outcomes: DataFrame
    doctor_slots: DataFrame
    new_appointments: DataFrame
    new_treatments: DataFrame


def book_with_treatment(calls: DataFrame, db: dict[str, DataFrame]) -> TreatmentBookingResult:
    """Booking with a treatment, all or nothing, in call order.

    A call is first checked (NOT_NULL, FOREIGN_KEY, CAPACITY); then, per
    patient, if the patient's all-time cost plus the cost of all their
    remaining calls would not fit a bill, all those calls are rejected
    (OVERFLOW). Only the remaining calls seek slots, so a rejected call takes
    none. Accepted calls add an appointment with its slot and a treatment.
    """
    cols = ["CallID", "CalledAt", "PatientID", "DoctorID", "AppointmentDate",
            "TreatmentTypeID", "Cost", "Notes"]
    c = calls.select(*cols)
    c = flag_known(c, db["patients"], "PatientID", "PatientID", "_pk")
    c = flag_known(c, db["doctors"], "DoctorID", "DoctorID", "_dk")
    c = flag_known(c, db["treatment_types"], "TreatmentTypeID", "TreatmentTypeID", "_tk")
    any_null = F.lit(False)
    for k in ("PatientID", "DoctorID", "AppointmentDate", "TreatmentTypeID", "Cost"):
        any_null = any_null | F.col(k).isNull()
    c = c.withColumn(
        "_invalid",
        F.when(any_null, F.lit(NOT_NULL))
        .when(~F.col("_pk") | ~F.col("_dk") | ~F.col("_tk"), F.lit(FOREIGN_KEY))
        .when(over_capacity(F.col("Notes"), TREATMENTS.capacity["Notes"]), F.lit(CAPACITY)),
    )
    valid = c.where(F.col("_invalid").isNull())
    asked = valid.groupBy("PatientID").agg(F.sum("Cost").alias("_asked"))
    given = care.patient_totals(
        db["treatments"],
        db["appointments"].join(asked.select("PatientID"), "PatientID", "left_semi"),
    ).select("PatientID", "TotalCost")
    over = (
        asked.join(given, "PatientID", "left")
        .where(~fits_money(F.coalesce(F.col("TotalCost"), F.lit(0)) + F.col("_asked")))
        .select("PatientID", F.lit(True).alias("_over"))
    )
    c = stable(
        c.join(over, "PatientID", "left").withColumn(
            "_invalid",
            F.coalesce(F.col("_invalid"), F.when(F.col("_over"), F.lit(OVERFLOW))),
        )
    )
    matched = match_slots(c.where(F.col("_invalid").isNull()), db["doctor_slots"])
    c = stable(
        c.join(matched, "CallID", "left")
        .withColumn(
            "Reason",
            F.coalesce(F.col("_invalid"), F.when(F.col("SlotID").isNull(), F.lit(NO_SLOT))),
        )
        .withColumn("Accepted", F.col("Reason").isNull())
    )
    base_a = db["appointments"].agg(F.max("AppointmentID")).first()[0] or 0
    base_t = db["treatments"].agg(F.max("TreatmentID")).first()[0] or 0
    seq = number_rows(
        c.where("Accepted").select("CallID", "CalledAt"), list(CALL_ORDER), "_n", 0
    ).select(
        "CallID",
        (F.col("_n") + F.lit(base_a)).alias("AppointmentID"),
        (F.col("_n") + F.lit(base_t)).alias("TreatmentID"),
    )
    decided = stable(c.join(seq, "CallID", "left"))
    outcomes = decided.select(
        "CallID",
        "Accepted",
        "Reason",
        F.when(F.col("Accepted"), F.lit(BOOKED_WITH_TREATMENT))
        .otherwise(F.lit(ROLLED_BACK))
        .alias("Message"),
        "SlotID",
        "AppointmentID",
        "TreatmentID",
    )
    ok = decided.where("Accepted")
    return TreatmentBookingResult(
        outcomes=outcomes,
        doctor_slots=book_slots_taken(db["doctor_slots"], ok),
        new_appointments=ok.select(
            "AppointmentID",
            "PatientID",
            "DoctorID",
            "AppointmentDate",
            F.lit("Scheduled").alias("Status"),
            "SlotID",
        ),
        new_treatments=ok.select(
            "TreatmentID", "AppointmentID", "TreatmentTypeID", "Cost", "Notes"
        ),
    )


def generate_bills(calls: DataFrame, db: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Bill calls in call order: (outcomes, new bills).

    A bill holds the patient's all-time treatment cost (0.00 if none). Totals
    are computed only for the patients that are billed: appointments are
    semi-joined to them before the treatments are summed.
    """
    c = calls.select("CallID", "CalledAt", "PatientID")
    c = flag_known(c, db["patients"], "PatientID", "PatientID", "_pk")
    billed = c.select("PatientID").where(F.col("PatientID").isNotNull()).distinct()
    totals = care.patient_totals(
        db["treatments"], db["appointments"].join(billed, "PatientID", "left_semi")
    ).select("PatientID", "TotalCost")
    c = c.join(totals, "PatientID", "left").withColumn(
        "_total", F.coalesce(F.col("TotalCost"), F.lit(0).cast("decimal(20,2)"))
    )
    c = c.withColumn(
        "Reason",
        F.when(F.col("PatientID").isNull(), F.lit(NOT_NULL))
        .when(~F.col("_pk"), F.lit(FOREIGN_KEY))
        .when(~fits_money(F.col("_total")), F.lit(OVERFLOW)),
    ).withColumn("Accepted", F.col("Reason").isNull())
    c = stable(c)
    seq = number_rows(
        c.where("Accepted").select("CallID", "CalledAt"), list(CALL_ORDER), "BillID", 0
    ).select("CallID", "BillID")
    decided = c.join(seq, "CallID", "left").withColumn(
        "TotalAmount",
        F.when(F.col("Accepted"), F.col("_total").cast("decimal(10,2)")),
    )
    outcomes = decided.select(
        "CallID",
        "Accepted",
        "Reason",
        F.when(
            F.col("Accepted"), F.concat(F.lit(BILL_MESSAGE), money_text(F.col("TotalAmount")))
        ).alias("Message"),
        "BillID",
        "PatientID",
        "TotalAmount",
    )
    bills = decided.where("Accepted").select(
        "BillID", "PatientID", "TotalAmount", F.lit("Pending").alias("PaymentStatus")
    )
    return outcomes, bills


def refresh_billing(
    bills: DataFrame,
    new_treatments: DataFrame,
    treatments: DataFrame,
    appointments: DataFrame,
) -> DataFrame:
    """Bills of patients touched by new treatments hold their all-time total.

    ``treatments`` and ``appointments`` already include the new rows. Only
    touched patients are re-summed; every other bill keeps its amount. No bill
    is added or removed and payment status is unchanged.
    """
    touched = (
        new_treatments.select("AppointmentID")
        .join(appointments.select("AppointmentID", "PatientID"), "AppointmentID")
        .select("PatientID")
        .distinct()
    )
    totals = care.patient_totals(
        treatments, appointments.join(touched, "PatientID", "left_semi")
    ).select("PatientID", "TotalCost")
    return (
        bills.join(totals, "PatientID", "left")
        .select(
            "BillID",
            "PatientID",
            F.coalesce(F.col("TotalCost").cast("decimal(10,2)"), F.col("TotalAmount")).alias(
                "TotalAmount"
            ),
            "PaymentStatus",
        )
    )
