import pytest

from slotmart.operators.booking import backfill_slots
from slotmart.plans import clinic
from tests.oracle import assert_same

CASES = [
    (clinic.book_appointments, clinic.BOOK_APPOINTMENTS_SQL),
    (clinic.book_appointments_atomic, clinic.BOOK_APPOINTMENTS_ATOMIC_SQL),
    (clinic.book_with_treatment, clinic.BOOK_WITH_TREATMENT_SQL),
    (clinic.generate_bills, clinic.GENERATE_BILLS_SQL),
    (clinic.billing_per_patient, clinic.BILLING_PER_PATIENT_SQL),
    (clinic.mark_slots_booked, clinic.MARK_SLOTS_BOOKED_SQL),
    (clinic.backfill_appointment_slots, clinic.BACKFILL_APPOINTMENT_SLOTS_SQL),
    (clinic.refresh_billing, clinic.REFRESH_BILLING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clinic_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), sql, root) > 0


def test_marked_places_are_linked_first(spark):
    time = "timestamp_ntz'2025-07-01 09:00'"
    appointments = spark.sql(
        f"select id AppointmentID, 1L PatientID, 3L DoctorID, {time} AppointmentDate, 'Scheduled' Status, "
        "if(id = 6, 5L, null) SlotID from range(6, 10)"
    )
    slots = spark.sql(f"select s.*, 3L DoctorID, {time} SlotTime from values (1L, false), (2L, true), (5L, true) s(SlotID, IsBooked)")
    links = backfill_slots(appointments, slots).collect()
    assert {r.AppointmentID: r.SlotID for r in links} == {7: 2, 8: 1, 9: None}
