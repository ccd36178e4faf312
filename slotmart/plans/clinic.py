"""Clinic jobs: bookings, bills and the derived slot flags and bill totals.

Each job reads the clinic tables and the call log from a folder, applies one
procedure to all of its calls at once (with the result of making them one at a
time in call order), writes the tables it changes plus an outcomes table to a
new run folder, publishes the run, and returns the outcomes.

The SQL constants state the same results for DuckDB over the stored tables and
serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmart.operators import booking, care
from slotmart.operators.update import flag_referenced, keyed_update
from slotmart.schemas import BOOK_APPOINTMENT, BOOK_WITH_TREATMENT, GENERATE_BILL
from slotmart.sources.calls import distinct_calls, read_calls
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_db

CLINIC = ("patients", "doctors", "doctor_slots", "treatment_types", "appointments", "treatments")


def clinic_db(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_db(spark, root, CLINIC)


def _calls(spark: SparkSession, root: str, call_type: str, *cols: str) -> DataFrame:
    return distinct_calls(read_calls(spark, root), call_type, cols)


BOOKING_ARGS = ("PatientID", "DoctorID", "AppointmentDate")
TREATMENT_ARGS = (*BOOKING_ARGS, "TreatmentTypeID", "Cost", "Notes")


def _run_booking(spark, root, out, atomic: bool, job: str) -> DataFrame:
    db = clinic_db(spark, root)
    res = booking.book_appointments(
        _calls(spark, root, BOOK_APPOINTMENT, *BOOKING_ARGS), db, atomic=atomic
    )
    folder = OutputFolder(spark, new_run_folder(spark, job, out))
    outcomes = folder.write("outcomes", res.outcomes)
    folder.write("doctor_slots", res.doctor_slots)
    folder.write("appointments_appended", res.new_appointments)
    folder.publish()
    return outcomes


def book_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book each plain booking call into a free slot, as the plain procedure does.

    A call takes its slot before its patient and doctor are checked, so a
    rejected call may still use up a slot; appointments record no SlotID.
    """
    return _run_booking(spark, root, out, False, "book_appointments")


def book_appointments_atomic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Plain booking as intended: invalid calls take no slot; appointments keep their slot."""
    return _run_booking(spark, root, out, True, "book_appointments_atomic")


def book_with_treatment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book a slot, an appointment and a treatment per call, all or nothing."""
    db = clinic_db(spark, root)
    res = booking.book_with_treatment(
        _calls(spark, root, BOOK_WITH_TREATMENT, *TREATMENT_ARGS), db
    )
    folder = OutputFolder(spark, new_run_folder(spark, "book_with_treatment", out))
    outcomes = folder.write("outcomes", res.outcomes)
    folder.write("doctor_slots", res.doctor_slots)
    folder.write("appointments_appended", res.new_appointments)
    folder.write("treatments_appended", res.new_treatments)
    folder.publish()
    return outcomes


def _bills(spark: SparkSession, root: str, db: dict[str, DataFrame]):
    return booking.generate_bills(_calls(spark, root, GENERATE_BILL, "PatientID"), db)


def generate_bills(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append a pending bill with the patient's all-time treatment cost per bill call."""
    outcomes, bills = _bills(spark, root, clinic_db(spark, root))
    folder = OutputFolder(spark, new_run_folder(spark, "generate_bills", out))
    written = folder.write("outcomes", outcomes)
    folder.write("bills_appended", bills)
    folder.publish()
    return written


def billing_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Total billed per patient over the bills generated from the call log."""
    db = clinic_db(spark, root)
    _, bills = _bills(spark, root, db)
    return care.billing_per_patient(db["patients"], bills)


def mark_slots_booked(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag every slot some appointment refers to; other slots keep their value."""
    db = clinic_db(spark, root)
    slots = flag_referenced(db["doctor_slots"], "SlotID", db["appointments"], "SlotID", "IsBooked")
    folder = OutputFolder(spark, new_run_folder(spark, "mark_slots_booked", out))
    written = folder.write("doctor_slots", slots)
    folder.publish()
    return written


def backfill_appointment_slots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link appointments that record no slot to the place they occupy.

    Writes the links, the appointments with them, and the slots with every newly
    linked place booked; returns the links. Appointments for which no place is
    left keep a NULL.
    """
    db = clinic_db(spark, root)
    folder = OutputFolder(spark, new_run_folder(spark, "backfill_appointment_slots", out))
    links = folder.write("links", booking.backfill_slots(db["appointments"], db["doctor_slots"]))
    folder.write("appointments", keyed_update(db["appointments"], links, "AppointmentID", ["SlotID"]))
    folder.write("doctor_slots", booking.book_slots_taken(db["doctor_slots"], links))
    folder.publish()
    return links


def refresh_billing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bills of patients with new treatments take their all-time total.

    Bills come from the bill calls over the stored treatments; new treatments
    are those the booking-with-treatment calls add.
    """
    db = clinic_db(spark, root)
    _, bills = _bills(spark, root, db)
    res = booking.book_with_treatment(
        _calls(spark, root, BOOK_WITH_TREATMENT, *TREATMENT_ARGS), db
    )
    folder = OutputFolder(spark, new_run_folder(spark, "refresh_billing", out))
    new_appts = folder.write("appointments_appended", res.new_appointments)
    new_treats = folder.write("treatments_appended", res.new_treatments)
    refreshed = booking.refresh_billing(
        bills,
        new_treats,
        db["treatments"].unionByName(new_treats),
        db["appointments"].unionByName(new_appts),
    )
    written = folder.write("bills", refreshed)
    folder.publish()
    return written


# --- SQL oracles ---------------------------------------------------------------

_SLOT_MATCH = """
rc AS (SELECT CallID, DoctorID, AppointmentDate,
              row_number() OVER (PARTITION BY DoctorID, AppointmentDate ORDER BY CalledAt, CallID) AS r
       FROM seek WHERE DoctorID IS NOT NULL AND AppointmentDate IS NOT NULL),
fs AS (SELECT SlotID, DoctorID, SlotTime,
              row_number() OVER (PARTITION BY DoctorID, SlotTime ORDER BY SlotID) AS r
       FROM doctor_slots WHERE IsBooked = FALSE),
m AS (SELECT rc.CallID, fs.SlotID FROM rc JOIN fs
      ON rc.DoctorID = fs.DoctorID AND rc.AppointmentDate = fs.SlotTime AND rc.r = fs.r)
"""

_BOOKING_CALLS_TEMPLATE = """
c AS (SELECT DISTINCT CallID, CalledAt, PatientID, DoctorID, AppointmentDate
      FROM call_log WHERE CallType = '{call_type}'{on_time}),
v AS (SELECT c.*,
        CASE WHEN PatientID IS NULL OR DoctorID IS NULL THEN 'NOT_NULL'
             WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = c.PatientID)
               OR NOT EXISTS (SELECT 1 FROM doctors d WHERE d.DoctorID = c.DoctorID)
             THEN 'FOREIGN_KEY' END AS inv
      FROM c)
"""
_BOOKING_CALLS = _BOOKING_CALLS_TEMPLATE.format(call_type=BOOK_APPOINTMENT, on_time="")

_BOOKING_SELECT = """
SELECT CallID, Reason IS NULL AS Accepted, Reason,
       CASE WHEN Reason IS NULL THEN 'Appointment successfully booked.'
            WHEN Reason = 'NO_SLOT' THEN 'No available slot for the doctor at the specified time.'
       END AS Message,
       SlotID,
       CASE WHEN Reason IS NULL THEN
         (SELECT COALESCE(MAX(AppointmentID), 0) FROM appointments)
         + row_number() OVER (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END
         AS AppointmentID
FROM d
"""

BOOK_APPOINTMENTS_SQL = f"""
WITH {_BOOKING_CALLS}, seek AS (SELECT * FROM v), {_SLOT_MATCH},
d AS (SELECT v.CallID, v.CalledAt, m.SlotID,
             CASE WHEN m.SlotID IS NULL THEN 'NO_SLOT' ELSE v.inv END AS Reason
      FROM v LEFT JOIN m USING (CallID))
{_BOOKING_SELECT}
"""

# Plain booking over the calls received within 24 hours, and LATE for the rest.
STREAM_BOOKINGS_SQL = f"""
WITH {_BOOKING_CALLS_TEMPLATE.format(
    call_type=BOOK_APPOINTMENT, on_time=" AND ReceivedAt <= CalledAt + INTERVAL 24 HOUR"
)}, seek AS (SELECT * FROM v), {_SLOT_MATCH},
d AS (SELECT v.CallID, v.CalledAt, m.SlotID,
             CASE WHEN m.SlotID IS NULL THEN 'NO_SLOT' ELSE v.inv END AS Reason
      FROM v LEFT JOIN m USING (CallID))
{_BOOKING_SELECT}
UNION ALL
SELECT DISTINCT CallID, FALSE, 'LATE', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(NULL AS BIGINT)
FROM call_log
WHERE CallType = '{BOOK_APPOINTMENT}' AND ReceivedAt > CalledAt + INTERVAL 24 HOUR
"""

BOOK_APPOINTMENTS_ATOMIC_SQL = f"""
WITH {_BOOKING_CALLS}, seek AS (SELECT * FROM v WHERE inv IS NULL), {_SLOT_MATCH},
d AS (SELECT v.CallID, v.CalledAt, m.SlotID,
             COALESCE(v.inv, CASE WHEN m.SlotID IS NULL THEN 'NO_SLOT' END) AS Reason
      FROM v LEFT JOIN m USING (CallID))
{_BOOKING_SELECT}
"""

_TREATMENT_DECISIONS = f"""
c AS (SELECT DISTINCT CallID, CalledAt, PatientID, DoctorID, AppointmentDate, TreatmentTypeID,
             Cost, Notes
      FROM call_log WHERE CallType = '{BOOK_WITH_TREATMENT}'),
v0 AS (SELECT c.*,
        CASE WHEN PatientID IS NULL OR DoctorID IS NULL OR AppointmentDate IS NULL
                  OR TreatmentTypeID IS NULL OR Cost IS NULL THEN 'NOT_NULL'
             WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = c.PatientID)
               OR NOT EXISTS (SELECT 1 FROM doctors d WHERE d.DoctorID = c.DoctorID)
               OR NOT EXISTS (SELECT 1 FROM treatment_types t
                              WHERE t.TreatmentTypeID = c.TreatmentTypeID)
             THEN 'FOREIGN_KEY'
             WHEN octet_length(encode(Notes)) > 65535 THEN 'CAPACITY' END AS inv0
      FROM c),
given AS (SELECT a.PatientID, SUM(t.Cost) AS g FROM treatments t
          JOIN appointments a ON t.AppointmentID = a.AppointmentID GROUP BY a.PatientID),
asked AS (SELECT PatientID, SUM(Cost) AS s FROM v0 WHERE inv0 IS NULL GROUP BY PatientID),
over AS (SELECT asked.PatientID FROM asked LEFT JOIN given USING (PatientID)
         WHERE COALESCE(g, 0) + s > 99999999.99),
v AS (SELECT v0.*, COALESCE(inv0, CASE WHEN PatientID IN (SELECT PatientID FROM over)
                                       THEN 'OVERFLOW' END) AS inv FROM v0),
seek AS (SELECT * FROM v WHERE inv IS NULL), {_SLOT_MATCH},
d AS (SELECT v.*, m.SlotID,
             COALESCE(v.inv, CASE WHEN m.SlotID IS NULL THEN 'NO_SLOT' END) AS Reason
      FROM v LEFT JOIN m USING (CallID)),
bwt AS (SELECT CallID, Reason IS NULL AS Accepted, Reason,
       CASE WHEN Reason IS NULL THEN 'Appointment and treatment successfully booked.'
            ELSE 'Transaction failed. Changes have been rolled back.' END AS Message,
       SlotID,
       CASE WHEN Reason IS NULL THEN
         (SELECT COALESCE(MAX(AppointmentID), 0) FROM appointments)
         + row_number() OVER (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END
         AS AppointmentID,
       CASE WHEN Reason IS NULL THEN
         (SELECT COALESCE(MAX(TreatmentID), 0) FROM treatments)
         + row_number() OVER (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END
         AS TreatmentID,
       PatientID, TreatmentTypeID, Cost
FROM d)
"""

BOOK_WITH_TREATMENT_SQL = f"""
WITH {_TREATMENT_DECISIONS}
SELECT CallID, Accepted, Reason, Message, SlotID, AppointmentID, TreatmentID FROM bwt
"""

_BILL_DECISIONS = f"""
bc AS (SELECT DISTINCT CallID, CalledAt, PatientID FROM call_log WHERE CallType = '{GENERATE_BILL}'),
tot AS (SELECT a.PatientID, SUM(t.Cost) AS s FROM treatments t
        JOIN appointments a ON t.AppointmentID = a.AppointmentID GROUP BY a.PatientID),
bd AS (SELECT bc.*, COALESCE(tot.s, 0) AS total,
          CASE WHEN bc.PatientID IS NULL THEN 'NOT_NULL'
               WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.PatientID = bc.PatientID)
                 THEN 'FOREIGN_KEY'
               WHEN COALESCE(tot.s, 0) > 99999999.99 THEN 'OVERFLOW' END AS Reason
       FROM bc LEFT JOIN tot USING (PatientID)),
gb AS (SELECT CallID, Reason IS NULL AS Accepted, Reason,
          CASE WHEN Reason IS NULL THEN 'Bill generated with total amount: ₹'
               || CAST(CAST(total AS DECIMAL(10,2)) AS VARCHAR) END AS Message,
          CASE WHEN Reason IS NULL THEN
            row_number() OVER (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END AS BillID,
          PatientID,
          CASE WHEN Reason IS NULL THEN CAST(total AS DECIMAL(10,2)) END AS TotalAmount
       FROM bd)
"""

GENERATE_BILLS_SQL = f"""
WITH {_BILL_DECISIONS}
SELECT CallID, Accepted, Reason, Message, BillID, PatientID, TotalAmount FROM gb
"""

BILLING_PER_PATIENT_SQL = f"""
WITH {_BILL_DECISIONS}
SELECT p.PatientID, p.Name AS PatientName,
       CAST(COALESCE(SUM(gb.TotalAmount), 0) AS DECIMAL(20,2)) AS TotalBilling
FROM patients p LEFT JOIN gb ON gb.PatientID = p.PatientID AND gb.Accepted
GROUP BY p.PatientID, p.Name
"""

MARK_SLOTS_BOOKED_SQL = """
SELECT s.SlotID, s.DoctorID, s.SlotTime,
       CASE WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.SlotID = s.SlotID) THEN TRUE
            ELSE s.IsBooked END AS IsBooked
FROM doctor_slots s
"""

REFRESH_BILLING_SQL = f"""
WITH {_BILL_DECISIONS}, {_TREATMENT_DECISIONS},
new_t AS (SELECT AppointmentID, PatientID, Cost FROM bwt WHERE Accepted),
touched AS (SELECT DISTINCT PatientID FROM new_t),
alltime AS (SELECT PatientID, SUM(Cost) AS s FROM (
              SELECT a.PatientID, t.Cost FROM treatments t
              JOIN appointments a ON t.AppointmentID = a.AppointmentID
              UNION ALL SELECT PatientID, Cost FROM new_t) x
            WHERE PatientID IN (SELECT PatientID FROM touched) GROUP BY PatientID)
SELECT gb.BillID, gb.PatientID,
       CAST(COALESCE(alltime.s, gb.TotalAmount) AS DECIMAL(10,2)) AS TotalAmount,
       'Pending' AS PaymentStatus
FROM gb LEFT JOIN alltime USING (PatientID)
WHERE gb.Accepted
"""

BACKFILL_APPOINTMENT_SLOTS_SQL = """
WITH a AS (SELECT AppointmentID, DoctorID, AppointmentDate AS t,
                  row_number() OVER (PARTITION BY DoctorID, AppointmentDate ORDER BY AppointmentID) AS r
           FROM appointments WHERE SlotID IS NULL),
s AS (SELECT SlotID, DoctorID, SlotTime AS t,
             row_number() OVER (PARTITION BY DoctorID, SlotTime
                                ORDER BY COALESCE(IsBooked, FALSE) DESC, SlotID) AS r
      FROM doctor_slots
      WHERE SlotID NOT IN (SELECT SlotID FROM appointments WHERE SlotID IS NOT NULL))
SELECT a.AppointmentID, s.SlotID FROM a LEFT JOIN s USING (DoctorID, t, r)
"""
