"""Slots for bookings that a patient's bill limit can rule out.

Calls at one doctor and time compete for its free places in call order. A
booking with treatment takes none if the patient's total would pass the limit,
which leaves the place to a later call; whether it would pass depends on the
patient's earlier bookings, and so on their places. One such chain can lead
through many patients.

Only patients whose treatments could pass the limit, if all were accepted, are
part of a chain, and only the places that they ask for. All other calls are
matched once. The rest is settled in rounds: places are given out as if the
bookings ruled out so far did not exist, then the patients' totals are followed
again. A round redoes only the places where that changed for a booking, and only
the patients whose bookings gained or lost a place. A call depends on earlier
calls alone, so this ends at the result of making the calls one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.operators.admission import INSUFFICIENT_STOCK, admit_in_order
from slotmart.operators.booking import NO_SLOT, match_slots
from slotmart.operators.keys import stable
from slotmart.sources.calls import CALL_ORDER
from slotmart.sources.store import new_run_folder

AT = ["DoctorID", "AppointmentDate"]
ROUND = "CallID long, DoctorID long, AppointmentDate timestamp_ntz, SlotID long, Over boolean, Changed boolean"


def _newest(log: DataFrame) -> DataFrame:
    """(CallID, Had, Over): each call's place and verdict after the last round that redid it."""
    last = F.max_by(F.struct(F.col("SlotID").alias("Had"), "Over"), "round")
    return log.groupBy("CallID").agg(last.alias("_v")).select("CallID", "_v.*")


def _rounds(calls: DataFrame, slots: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Settle ``calls``; yields what each round redid, written to ``folder`` as ``round=<n>``."""
    spark = calls.sparkSession
    log = spark.createDataFrame([], ROUND + ", round int")
    redo, n = calls, 0
    while True:
        known = _newest(log)
        own = redo.join(known, "CallID", "left").withColumn("Over", F.coalesce("Over", F.lit(False)))
        own = own.join(match_slots(own.where("NOT Over"), slots), "CallID", "left")
        own = stable(own)
        turned = own.where("Limited")
        if n:
            turned = turned.where(F.col("SlotID").isNull() != F.col("Had").isNull())
        theirs = (
            calls.where("Limited")
            .join(turned.select("PatientID").distinct(), "PatientID", "left_semi")
            .join(known.withColumnRenamed("Over", "_was"), "CallID", "left")
            .join(own.select("CallID", "SlotID", F.lit(True).alias("_own")), "CallID", "left")
            .withColumn("SlotID", F.when(F.col("_own"), F.col("SlotID")).otherwise(F.col("Had")))
            .withColumn("Reject", F.when(F.col("SlotID").isNull(), F.lit(NO_SLOT)))
        )
        followed = admit_in_order(theirs, "PatientID", list(CALL_ORDER), qty="Cents", start="Room", wide=True)
        over = F.coalesce(F.col("Reason") == INSUFFICIENT_STOCK, F.lit(False))
        followed = stable(
            followed.select("CallID", *AT, "SlotID", over.alias("Over"), (over != F.coalesce("_was", F.lit(False))).alias("Changed"))
        )
        rest = own.join(followed, "CallID", "left_anti").select("CallID", *AT, "SlotID", "Over", F.lit(False).alias("Changed"))
        followed.unionByName(rest).write.parquet(f"{folder}/round={n}")
        log = spark.read.schema(ROUND + ", round int").parquet(folder)
        done = log.where(F.col("round") == n)
        yield done
        changed = done.where("Changed")
        if changed.isEmpty():
            return
        redo, n = calls.join(changed.select(*AT).distinct(), AT, "left_semi"), n + 1


def contested_calls(seekers: DataFrame) -> DataFrame | None:
    """The calls whose place can depend on a bill limit, with ``Limited`` for those that it can rule out. None without such."""
    asked = seekers.where(F.col("Cents").isNotNull()).groupBy("PatientID")
    most = asked.agg(F.sum(F.greatest("Cents", F.lit(0))).alias("_most"), F.min("Room").alias("_room"))
    tight = stable(most.where("_most > _room").select("PatientID", F.lit(True).alias("_tight")))
    if tight.isEmpty():
        return None
    marked = seekers.join(tight, "PatientID", "left").withColumn(
        "Limited", F.col("Cents").isNotNull() & F.col("_tight").isNotNull()
    )
    return stable(marked.drop("_tight").join(marked.where("Limited").select(*AT).distinct(), AT, "left_semi"))


def match_limited(seekers: DataFrame, slots: DataFrame) -> DataFrame:
    """(CallID, SlotID, Over) for each seeking call.

    ``seekers`` has CallID, CalledAt, DoctorID, AppointmentDate, PatientID, and
    for bookings with treatment ``Cents``, their cost, and ``Room``, what the
    patient's bill can still take before the first call; both are NULL for
    others. ``Over`` tells that a booking would have passed the limit; its
    SlotID means nothing then. Else SlotID is NULL when no place was left.
    """
    calls = contested_calls(seekers)
    if calls is None:
        return match_slots(seekers, slots).withColumn("Over", F.lit(False))
    places = calls.select("DoctorID", F.col("AppointmentDate").alias("SlotTime")).distinct()
    asked = stable(slots.join(places, ["DoctorID", "SlotTime"], "left_semi"))
    folder = new_run_folder(seekers.sparkSession, "limited_booking")
    for _ in _rounds(calls, asked, folder):
        pass
    log = seekers.sparkSession.read.schema(ROUND + ", round int").parquet(folder)
    others = match_slots(seekers.join(calls, "CallID", "left_anti"), slots).withColumn("Over", F.lit(False))
    return others.unionByName(_newest(log).withColumnRenamed("Had", "SlotID"))
