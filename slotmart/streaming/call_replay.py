"""All clinic and marketplace calls, applied in call order while the call log arrives.

Every release applies its own calls to the tables as the release before left
them. Tables that only grow are kept as the stored table and one layer of new
rows per release; slots and products, whose rows change, are written anew. A
release lists the layers it stands on, so one that is redone leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.operators import care
from slotmart.operators.replay import replay_clinic, replay_marketplace
from slotmart.plans.clinic import CLINIC, TREATMENT_ARGS
from slotmart.plans.marketplace import COMMISSION_ARGS, MARKETPLACE, ORDER_ARGS, PAYMENT_ARGS, REVIEW_ARGS
from slotmart.schemas import CLINIC_CALLS, MARKETPLACE_CALLS
from slotmart.sources.store import OutputFolder
from slotmart.sources.tables import read_db
from slotmart.streaming.held import HeldStream
from slotmart.streaming.sinks import StreamRun

KEYS = ("SlotID", "AppointmentID", "TreatmentID", "BillID", "OrderID", "OrderItemID", "PaymentID", "ReviewID", "CommissionID")
OUTCOMES = T.StructType(
    [
        T.StructField("CallID", T.LongType()),
        T.StructField("CallType", T.StringType()),
        T.StructField("Accepted", T.BooleanType()),
        T.StructField("Reason", T.StringType()),
        *(T.StructField(k, T.LongType()) for k in KEYS),
    ]
)
CHANGING = ("doctor_slots", "products")
GROWING = (
    "appointments", "treatments", "bills", "shop_orders", "order_lines", "payments", "reviews", "commissions", "audit_log", "order_calls"
)


def tables_after(spark: SparkSession, stored: dict[str, DataFrame], release: OutputFolder | None) -> dict[str, DataFrame]:
    """The tables as ``release`` left them; the stored ones when there is none yet."""
    if release is None:
        return stored
    layers = [r.path for r in release.read("layers").collect()]  # one row per release
    db = {**stored, **{name: release.read(name) for name in CHANGING}}
    for name in GROWING:
        added = spark.read.parquet(*[f"{path}/{name}" for path in layers])
        db[name] = stored[name].unionByName(added) if name in stored else added
    return db


def bills_with_totals(db: dict[str, DataFrame]) -> DataFrame:
    """All bills at their patients' all-time totals: each new treatment sets every bill of its patient."""
    billed = db["appointments"].join(db["bills"].select("PatientID").distinct(), "PatientID", "left_semi")
    totals = care.patient_totals(db["treatments"], billed).select("PatientID", F.col("TotalCost").alias("_total"))
    amount = F.coalesce("_total", F.lit(0)).cast("decimal(10,2)")
    return db["bills"].join(totals, "PatientID", "left").withColumn("TotalAmount", amount).select(*db["bills"].columns)


def stream_call_replay(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Apply all clinic and marketplace calls while the call log arrives; one outcome per call.

    Calls received more than 24 hours late are rejected LATE. The others are
    held until no earlier call can still arrive, then applied in call order,
    each seeing the effects of all earlier ones. The final tables are written
    once the stream has drained.
    """
    run = StreamRun(spark, "stream_call_replay", folder)
    stored = {**read_db(spark, root, CLINIC), **read_db(spark, root, MARKETPLACE)}
    args = list(dict.fromkeys(["CallType", *TREATMENT_ARGS, *ORDER_ARGS, *PAYMENT_ARGS, *REVIEW_ARGS, *COMMISSION_ARGS]))

    def apply(calls: DataFrame, previous: OutputFolder | None, out: OutputFolder) -> None:
        db = tables_after(spark, stored, previous)
        clinic = replay_clinic(calls.where(F.col("CallType").isin(list(CLINIC_CALLS))), db)
        market = replay_marketplace(calls.where(F.col("CallType").isin(list(MARKETPLACE_CALLS))), db)
        outcomes = clinic.outcomes.unionByName(market.outcomes, allowMissingColumns=True)
        out.write("outcomes", outcomes.select(*OUTCOMES.names))
        for name in CHANGING:
            out.write(name, {**clinic.tables, **market.tables}[name])
        for name, rows in {**clinic.added, **market.added, "order_calls": market.order_calls}.items():
            out.write(name, rows)
        own = spark.createDataFrame([(out.path,)], "path string")
        out.write("layers", previous.read("layers").unionByName(own) if previous else own)

    held = HeldStream(spark, run, "", args, OUTCOMES, apply, call_types=[*CLINIC_CALLS, *MARKETPLACE_CALLS])
    outcomes = held.run_stream(root, source, max_files)
    final = tables_after(spark, stored, held.drained)
    final["bills"] = bills_with_totals(final)
    for name in (*CHANGING, *GROWING[:-1]):
        run.write_final(name, final[name])
    return run.write_final("outcomes", outcomes)
