"""Streams over several micro-batches, and restarts, equal the batch jobs."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from slotmart.plans import marketplace, reports
from slotmart.plans.clinic import CLINIC, TREATMENT_ARGS
from slotmart.plans.marketplace import COMMISSION_ARGS, MARKETPLACE, ORDER_ARGS, PAYMENT_ARGS, REVIEW_ARGS
from slotmart.streaming import call_replay, jobs, sinks
from slotmart.streaming.sinks import UpsertLog
from tests.oracle import rows_of_spark


def _split(root, table, key, parts, folder):
    """Write a table as ``parts`` files in key order, oldest first."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by(key)
    n = t.num_rows
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
        time.sleep(0.05)


def _same(a, b):
    ra, rb = sorted(rows_of_spark(a)), sorted(rows_of_spark(b))
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.fixture()
def feed():
    return tempfile.mkdtemp(dir="/tmp", prefix="run-")


def test_stream_stock_over_batches_equals_deduct_stock(spark, sf001, feed):
    _split(sf001, "order_lines", "OrderItemID", 3, feed)
    got = jobs.stream_stock(spark, sf001, source=feed, max_files=1)
    _same(got, marketplace.deduct_stock(spark, sf001))


def test_stream_stock_restart_resumes(spark, sf001, feed):
    src = tempfile.mkdtemp(dir="/tmp", prefix="run-")
    _split(sf001, "order_lines", "OrderItemID", 3, src)
    run = os.path.join(tempfile.mkdtemp(dir="/tmp", prefix="run-"), "stock")
    for i in range(2):
        os.link(os.path.join(src, f"part-{i}.parquet"), os.path.join(feed, f"part-{i}.parquet"))
    first = jobs.stream_stock(spark, sf001, folder=run, source=feed, max_files=1).count()
    time.sleep(0.05)
    os.link(os.path.join(src, "part-2.parquet"), os.path.join(feed, "part-2.parquet"))
    got = jobs.stream_stock(spark, sf001, folder=run, source=feed, max_files=1)
    assert got.count() > first
    _same(got, marketplace.deduct_stock(spark, sf001))


def test_stream_vendor_monthly_sales_over_batches(spark, sf001, feed):
    _split(sf001, "order_lines", "OrderItemID", 3, feed)
    got = jobs.stream_vendor_monthly_sales(spark, sf001, source=feed, max_files=1)
    _same(got, reports.vendor_monthly_sales(spark, sf001))


def test_stream_billing_over_batches(spark, sf001, feed):
    _split(sf001, "treatments", "TreatmentID", 3, feed)
    got = jobs.stream_billing(spark, sf001, source=feed, max_files=1)
    want = (
        reports.patient_treatment_totals(spark, sf001)
        .where("TreatmentCount > 0")
        .selectExpr("PatientID", "TotalCost AS TotalAmount", "TotalCost > 99999999.99 AS Overflow")
    )
    _same(got, want)


def test_ingest_keeps_each_call_once(spark, sf001, feed):
    _split(sf001, "call_log", "ReceivedAt", 3, feed)
    got = jobs.ingest_call_stream(spark, sf001, source=feed, max_files=1)
    want = spark.read.parquet(os.path.join(sf001, "call_log.parquet")).dropDuplicates(["CallID"])
    _same(got, want)


def test_stream_avg_rating_over_batches(spark, sf001, feed):
    _split(sf001, "call_log", "ReceivedAt", 3, feed)
    got = jobs.stream_avg_rating(spark, sf001, source=feed, max_files=1)
    _same(got, marketplace.refresh_avg_rating(spark, sf001))


def _on_time_batch(spark, root, call_type, args, names, op):
    from pyspark.sql import functions as F

    from slotmart.sources.calls import distinct_calls, read_calls
    from slotmart.sources.tables import read_db

    late = F.col("ReceivedAt") > F.col("CalledAt") + F.expr("INTERVAL 24 HOURS")
    calls = distinct_calls(read_calls(spark, root), call_type, [*args, "ReceivedAt"])
    return op(calls.where(~late), read_db(spark, root, names)), calls.where(late).select("CallID")


def test_stream_place_orders_over_batches(spark, sf001, feed):
    from slotmart.operators import orders
    from slotmart.plans.marketplace import MARKETPLACE, ORDER_ARGS

    _split(sf001, "call_log", "ReceivedAt", 3, feed)
    got = jobs.stream_place_orders(spark, sf001, source=feed, max_files=1)
    want, late = _on_time_batch(
        spark, sf001, "place_order", ORDER_ARGS, MARKETPLACE,
        lambda c, db: orders.place_orders(c, db, 2).outcomes,
    )
    _same(got.join(late, "CallID", "left_anti"), want.select(*got.columns))
    assert got.where("Reason = 'LATE'").count() == late.count()


def test_stream_bookings_over_batches(spark, sf001, feed):
    from slotmart.operators import booking
    from slotmart.plans.clinic import BOOKING_ARGS, CLINIC

    _split(sf001, "call_log", "ReceivedAt", 3, feed)
    got = jobs.stream_bookings(spark, sf001, source=feed, max_files=1)
    want, late = _on_time_batch(
        spark, sf001, "book_appointment", BOOKING_ARGS, CLINIC,
        lambda c, db: booking.book_appointments(c, db).outcomes,
    )
    _same(got.join(late, "CallID", "left_anti"), want.select(*got.columns))
    assert got.where("Reason = 'LATE'").count() == late.count()


def test_held_orders_with_files_out_of_order_and_a_second_run(spark, sf0001, feed):
    from slotmart.operators import orders
    from slotmart.plans.marketplace import MARKETPLACE, ORDER_ARGS

    source = tempfile.mkdtemp(dir="/tmp", prefix="run-")
    run = os.path.join(tempfile.mkdtemp(dir="/tmp", prefix="run-"), "orders")
    _split(sf0001, "call_log", "ReceivedAt", 3, source)
    for parts in ([2, 0], [1]):  # the newest calls come first, some only in the second run
        for part in parts:
            with open(os.path.join(source, f"part-{part}.parquet"), "rb") as old, open(os.path.join(feed, f"part-{part}.parquet"), "wb") as new:
                new.write(old.read())
            time.sleep(0.05)
        got = jobs.stream_place_orders(spark, sf0001, folder=run, source=feed, max_files=1)
    want, late = _on_time_batch(
        spark, sf0001, "place_order", ORDER_ARGS, MARKETPLACE,
        lambda c, db: orders.place_orders(c, db, 2).outcomes,
    )
    _same(got.join(late, "CallID", "left_anti"), want.select(*got.columns))
    assert got.where("Reason = 'LATE'").count() == late.count()


def test_upsert_log_reads_finished_attempts_only(spark, feed):
    log = UpsertLog(spark, feed, StructType.fromDDL("k long, v long"))
    assert log.all_rows().count() == 0
    # An attempt cut off after some rows, made up for this test; its name sorts first.
    spark.range(4).selectExpr("id AS k", "0L AS v").write.parquet(f"{feed}/batch_id=0/attempt=a0")
    assert log.all_rows().count() == 0
    log.write_batch(spark.range(10).selectExpr("id AS k", "1L AS v"), 0)
    assert log.latest(["k"]).where("v = 1").count() == log.all_rows().count() == 10


def test_log_of_changes_reads_few_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sinks, "WHOLE", 2)
    log = UpsertLog(spark, str(tmp_path / "stock"), jobs.STOCK_LEVELS)
    assert log.latest(["ProductID"], before=0).count() == 0
    for batch, changes in enumerate([[(1, 5), (2, 7)], [(2, None)], [(3, 1)], [(1, 4)], [(3, 0)]]):
        log.write_changes(spark.createDataFrame(changes, jobs.STOCK_LEVELS), "ProductID", batch)
    known = [{r.ProductID: r.StockQty for r in log.latest(["ProductID"], before=b).collect()} for b in range(6)]
    assert known == [{}, {1: 5, 2: 7}, {1: 5, 2: None}, {1: 5, 2: None, 3: 1}, {1: 4, 2: None, 3: 1}, {1: 4, 2: None, 3: 0}]
    assert log.all_rows(batch_id=3).count() == 3 and log.all_rows(batch_id=4).count() == 1


def test_stream_call_replay_equals_both_replays(spark, sf0001, feed):
    from slotmart.operators.replay import replay_clinic, replay_marketplace
    from slotmart.schemas import CLINIC_CALLS, MARKETPLACE_CALLS

    run = os.path.join(feed, "run")
    calls = tempfile.mkdtemp(dir="/tmp", prefix="run-")
    _split(sf0001, "call_log", "ReceivedAt", 3, calls)
    got = call_replay.stream_call_replay(spark, sf0001, folder=run, source=calls, max_files=1)
    args = (*TREATMENT_ARGS, *ORDER_ARGS, *PAYMENT_ARGS, *REVIEW_ARGS[2:], *COMMISSION_ARGS, "CallType")
    clinic, late = _on_time_batch(spark, sf0001, CLINIC_CALLS, args, CLINIC, replay_clinic)
    market, late_too = _on_time_batch(spark, sf0001, MARKETPLACE_CALLS, args, MARKETPLACE, replay_marketplace)
    want = clinic.outcomes.unionByName(market.outcomes, allowMissingColumns=True)
    _same(got.where("NOT Reason <=> 'LATE'").drop("CallType"), want.select(*got.columns).drop("CallType"))
    assert got.where("Reason = 'LATE'").count() == late.count() + late_too.count()
    (version,) = os.listdir(os.path.join(run, "versions"))
    for name, table in {**clinic.tables, **market.tables}.items():
        _same(spark.read.parquet(f"{run}/versions/{version}/{name}").select(*table.columns), table)
