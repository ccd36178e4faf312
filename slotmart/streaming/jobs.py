"""Streaming jobs that keep derived tables current while changes arrive.

Each job reads one table (or the call log) as a stream, joins it with static
tables, keeps its running values in Spark's state store, and writes to a
replay-safe sink (``sinks``). Run with ``trigger(availableNow=True)`` they
process everything that has arrived and stop; run again with the same
``folder`` they resume from their checkpoint without losing or repeating
input. Each job returns its final table, read back from the sink.

The de-duplication state keeps every key seen, as the rules require (a copy
may arrive at any time); on a cluster use the RocksDB state store provider so
that this state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.functions.money import commission_of, exact_mean, fits_money
from slotmart.operators import orders, sales
from slotmart.operators.update import flag_referenced, keyed_update
from slotmart.schemas import (
    ADD_REVIEW,
    APPOINTMENTS,
    CALL_LOG,
    ORDER_LINES,
    TREATMENTS,
    TableSpec,
)
from slotmart.sources.tables import read_db, read_table
from slotmart.streaming.sinks import StreamRun, UpsertLog, run_available, stream_table


def _source(spark, root, spec: TableSpec, source: str | None, max_files: int | None):
    if source:
        return stream_table(spark, source, spec, None, max_files)
    return stream_table(spark, root, spec, f"{spec.name}.parquet", max_files)


def ingest_call_stream(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep a calls table holding each call exactly once, across retries and restarts.

    Calls are written as they arrived, unchecked and unchanged; a CallID seen
    before, in this or an earlier micro-batch, is a retry and is dropped.
    """
    run = StreamRun(spark, "ingest_call_stream", folder)
    calls = _source(spark, root, CALL_LOG, source, max_files).dropDuplicates(["CallID"])
    run_available(
        calls.writeStream.format("parquet").option("path", run.path("calls")),
        run.checkpoint("calls"),
    )
    return spark.read.schema(CALL_LOG.schema).parquet(run.path("calls"))


BILLING_TOTALS = T.StructType(
    [T.StructField("PatientID", T.LongType()), T.StructField("TotalAmount", T.DecimalType(20, 2))]
)


def stream_billing(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep each patient's all-time treatment total current as treatments arrive.

    Treatments are joined with the static appointments to find their patient;
    the running sum per patient lives in the state store and every batch
    writes the absolute totals of the patients it touched.
    """
    run = StreamRun(spark, "stream_billing", folder)
    db = read_db(spark, root, ("appointments", "patients"))
    treatments = (
        _source(spark, root, TREATMENTS, source, max_files)
        .select("TreatmentID", "AppointmentID", "Cost")
        .dropDuplicates(["TreatmentID"])
    )
    owners = db["appointments"].select("AppointmentID", "PatientID").where(
        F.col("PatientID").isNotNull()
    )
    totals = (
        treatments.join(owners, "AppointmentID")
        .groupBy("PatientID")
        .agg(F.sum("Cost").cast("decimal(20,2)").alias("TotalAmount"))
    )
    log = UpsertLog(spark, run.path("totals_log"), BILLING_TOTALS)
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(log.write_batch),
        run.checkpoint("totals"),
    )
    final = (
        log.latest(["PatientID"])
        .join(db["patients"].select("PatientID"), "PatientID", "left_semi")
        .select("PatientID", "TotalAmount", (~fits_money(F.col("TotalAmount"))).alias("Overflow"))
    )
    return run.write_final("billing_totals", final)


FLAGGED = T.StructType([T.StructField("SlotID", T.LongType())])


def stream_slot_flags(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Flag slots as booked while appointments arrive; each batch stands alone."""
    run = StreamRun(spark, "stream_slot_flags", folder)
    referenced = (
        _source(spark, root, APPOINTMENTS, source, max_files)
        .select("SlotID")
        .where(F.col("SlotID").isNotNull())
    )
    log = UpsertLog(spark, run.path("flagged_log"), FLAGGED)
    run_available(
        referenced.writeStream.foreachBatch(
            lambda df, bid: log.write_batch(df.distinct(), bid)
        ),
        run.checkpoint("flags"),
    )
    slots = flag_referenced(
        read_table(spark, root, "doctor_slots"), "SlotID", log.all_rows(), "SlotID", "IsBooked"
    )
    return run.write_final("doctor_slots", slots)


RATING_TOTALS = T.StructType(
    [
        T.StructField("ProductID", T.LongType()),
        T.StructField("_sum", T.LongType()),
        T.StructField("_cnt", T.LongType()),
    ]
)


ACCEPTED_REVIEWS = T.StructType(
    [
        *(CALL_LOG.schema[c] for c in ("CallID", "ProductID", "CustomerID", "Rating", "Comment")),
        T.StructField("ReviewDate", CALL_LOG.schema["CalledAt"].dataType),
    ]
)


def stream_avg_rating(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep product ratings current while review calls arrive.

    Each distinct call is judged once, at its first arrival, by the review rules
    against the static orders, lines, users and products. Accepted reviews are
    appended to a log of reviews; each batch adds its own to the sums and counts
    of the products it touched.
    """
    run = StreamRun(spark, "stream_avg_rating", folder)
    db = read_db(spark, root, ("shop_users", "products", "shop_orders", "order_lines"))
    bought = orders.purchases(db["order_lines"], db["shop_orders"])
    calls = (
        _source(spark, root, CALL_LOG, source, max_files)
        .where(F.col("CallType") == ADD_REVIEW)
        .select("CallID", "CalledAt", "CustomerID", "ProductID", "Rating", "Comment")
        .dropDuplicates(["CallID"])
    )
    accepted = orders.review_decisions(calls, db, bought).where("Accepted")
    reviews = UpsertLog(spark, run.path("reviews_log"), ACCEPTED_REVIEWS)
    log = UpsertLog(spark, run.path("ratings_log"), RATING_TOTALS)

    def add(batch: DataFrame, batch_id: int) -> None:
        reviews.write_batch(batch, batch_id)
        new = orders.review_ratings(reviews.all_rows(batch_id))
        known = log.latest(["ProductID"], before=batch_id).join(new.select("ProductID"), "ProductID", "left_semi")
        sums = known.unionByName(new).groupBy("ProductID").agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
        log.write_changes(sums, "ProductID", batch_id)

    accepted = accepted.select(*ACCEPTED_REVIEWS.names[:-1], F.col("CalledAt").alias("ReviewDate"))
    run_available(accepted.writeStream.foreachBatch(add), run.checkpoint("reviews"))
    ratings = log.latest(["ProductID"]).select(
        "ProductID",
        exact_mean(F.col("_sum"), F.col("_cnt"), 1).cast("decimal(2,1)").alias("AvgRating"),
    )
    products = keyed_update(db["products"], ratings, "ProductID", ["AvgRating"])
    return run.write_final("products", products).select("ProductID", "AvgRating")


SALES_TOTALS = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Lines", T.LongType()),
        T.StructField("TotalSales", T.DecimalType(20, 2)),
    ]
)


def stream_vendor_monthly_sales(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep each vendor's monthly sales and commission current as lines arrive.

    Months are never closed, so no line is late; each distinct line counts once.
    """
    run = StreamRun(spark, "stream_vendor_monthly_sales", folder)
    db = read_db(spark, root, ("products", "shop_orders"))
    lines = _source(spark, root, ORDER_LINES, source, max_files)
    totals = sales.line_sales(lines, db["products"], db["shop_orders"]).groupBy(
        "VendorID", "Month"
    ).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Amount").cast("decimal(20,2)").alias("TotalSales"),
    )
    log = UpsertLog(spark, run.path("sales_log"), SALES_TOTALS)
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(log.write_batch),
        run.checkpoint("sales"),
    )
    final = log.latest(["VendorID", "Month"]).select(
        "VendorID",
        "Month",
        "Lines",
        "TotalSales",
        commission_of(F.col("TotalSales")).cast("decimal(20,2)").alias("CommissionAmount"),
    )
    return run.write_final("vendor_monthly_sales", final)


ARRIVED_LINES = T.StructType([f for f in ORDER_LINES.schema.fields if f.name != "ItemPrice"])
STOCK_OUT = T.StructType(
    [
        T.StructField("OrderItemID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("Accepted", T.BooleanType()),
        T.StructField("Reason", T.StringType()),
        T.StructField("StockAfter", T.IntegerType()),
    ]
)
STOCK_LEVELS = T.StructType(
    [T.StructField("ProductID", T.LongType()), T.StructField("StockQty", T.IntegerType())]
)


def stream_stock(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Admit directly loaded order lines against running stock as they arrive.

    Batches apply in arrival order and lines inside a batch in OrderItemID
    order, by the batch operator, which spreads a hot product over many tasks.
    Each batch starts from the stock that the batches before it left and writes
    the stock of the products it touched. A batch that is replayed after a
    restart starts from the same stock again. The final stock is written to
    products.
    """
    run = StreamRun(spark, "stream_stock", folder)
    db = read_db(spark, root, ("products", "shop_orders"))
    arrived = UpsertLog(spark, run.path("lines_log"), ARRIVED_LINES)
    outcomes = UpsertLog(spark, run.path("outcomes_log"), STOCK_OUT)
    stock = UpsertLog(spark, run.path("stock_log"), STOCK_LEVELS)

    def admit(batch: DataFrame, batch_id: int) -> None:
        arrived.write_batch(batch, batch_id)
        products = keyed_update(db["products"], stock.latest(["ProductID"], before=batch_id), "ProductID", ["StockQty"])
        step = orders.deduct_stock(arrived.all_rows(batch_id), products, db["shop_orders"])
        outcomes.write_batch(step.outcomes, batch_id)
        stock.write_changes(step.stock, "ProductID", batch_id)

    lines = _source(spark, root, ORDER_LINES, source, max_files).select(*ARRIVED_LINES.names).dropDuplicates(["OrderItemID"])
    run_available(lines.writeStream.foreachBatch(admit), run.checkpoint("lines"))
    run.write_final("products", keyed_update(db["products"], stock.latest(["ProductID"]), "ProductID", ["StockQty"]))
    return outcomes.all_rows()


ORDER_OUTCOMES = T.StructType(
    [
        T.StructField("CallID", T.LongType()),
        T.StructField("Accepted", T.BooleanType()),
        T.StructField("Reason", T.StringType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("OrderItemID", T.LongType()),
        T.StructField("StockAfter", T.IntegerType()),
    ]
)


def _keys_row(spark: SparkSession, **values: int) -> DataFrame:
    names = list(values)
    return spark.createDataFrame([tuple(values[n] for n in names)], ", ".join(f"{n} long" for n in names))


def stream_place_orders(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Admit order calls against running stock while the call log arrives.

    Calls received more than 24 hours after they were made are rejected LATE;
    the others are held until no earlier call can still arrive, then applied
    in call order by the order procedure (two deductions) to the stock, orders,
    lines and audit rows the previous release wrote.
    """
    from slotmart.plans.marketplace import MARKETPLACE, ORDER_ARGS
    from slotmart.schemas import PLACE_ORDER
    from slotmart.streaming.held import HeldStream

    run = StreamRun(spark, "stream_place_orders", folder)
    db = read_db(spark, root, MARKETPLACE)
    first = (orders.max_key(db["shop_orders"], "OrderID"), orders.max_key(db["order_lines"], "OrderItemID"), 0)

    def apply(calls, previous, out):
        if previous is None:
            products, (o, i, log) = db["products"], first
        else:
            products = previous.read("products")
            k = previous.read("keys").first()
            o, i, log = k.orders, k.items, k.logs
        placed = orders.place_orders(
            calls, {**db, "products": products}, 2, log_base=log, key_bases=(o, i)
        )
        written = out.write("outcomes", placed.outcomes)
        out.write("products", placed.products)
        out.write("shop_orders_appended", placed.new_orders)
        out.write("order_lines_appended", placed.new_lines)
        out.write("audit_log", placed.new_audit)
        n = written.where("Accepted").count()
        out.write("keys", _keys_row(spark, orders=o + n, items=i + n, logs=log + n))

    held = HeldStream(spark, run, PLACE_ORDER, list(ORDER_ARGS), ORDER_OUTCOMES, apply)
    return run.write_final("outcomes", held.run_stream(root, source, max_files))


BOOKING_OUTCOMES = T.StructType(
    [
        T.StructField("CallID", T.LongType()),
        T.StructField("Accepted", T.BooleanType()),
        T.StructField("Reason", T.StringType()),
        T.StructField("Message", T.StringType()),
        T.StructField("SlotID", T.LongType()),
        T.StructField("AppointmentID", T.LongType()),
    ]
)


def stream_bookings(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Book plain booking calls into free slots while the call log arrives.

    Late calls (received more than 24 hours after they were made) are rejected
    LATE and take no slot; the others are held until no earlier call can still
    arrive, then applied in call order by the plain booking rules to the slot
    flags and appointment keys the previous release wrote.
    """
    from slotmart.operators import booking
    from slotmart.plans.clinic import BOOKING_ARGS, CLINIC
    from slotmart.schemas import BOOK_APPOINTMENT
    from slotmart.streaming.held import HeldStream

    run = StreamRun(spark, "stream_bookings", folder)
    db = read_db(spark, root, CLINIC)
    first = orders.max_key(db["appointments"], "AppointmentID")

    def apply(calls, previous, out):
        if previous is None:
            slots, base = db["doctor_slots"], first
        else:
            slots = previous.read("doctor_slots")
            base = previous.read("keys").first().appointments
        res = booking.book_appointments(
            calls, {**db, "doctor_slots": slots}, atomic=False, key_base=base
        )
        written = out.write("outcomes", res.outcomes)
        out.write("doctor_slots", res.doctor_slots)
        out.write("appointments_appended", res.new_appointments)
        n = written.where("Accepted").count()
        out.write("keys", _keys_row(spark, appointments=base + n))

    held = HeldStream(spark, run, BOOK_APPOINTMENT, list(BOOKING_ARGS), BOOKING_OUTCOMES, apply)
    return run.write_final("outcomes", held.run_stream(root, source, max_files))


# --- SQL oracles: the final results the streams reach once drained -------------

INGEST_CALL_STREAM_SQL = "SELECT DISTINCT * FROM call_log"

STREAM_BILLING_SQL = """
SELECT a.PatientID, CAST(SUM(t.Cost) AS DECIMAL(20,2)) AS TotalAmount,
       SUM(t.Cost) > 99999999.99 AS Overflow
FROM (SELECT DISTINCT TreatmentID, AppointmentID, Cost FROM treatments) t
JOIN appointments a ON t.AppointmentID = a.AppointmentID
WHERE a.PatientID IN (SELECT PatientID FROM patients)
GROUP BY a.PatientID
"""
