"""Order admission run one calendar day at a time.

Each run applies one day's order calls, in call order, to the tables as the runs
before left them, continuing their key numbering. No table is written anew: the
stored tables are the base, and every run adds a layer on top. An accepted call
adds exactly one order, one line and one audit row and sets one product's stock,
so a layer holds one row per call with all of that, and the four tables of a day
appear together with one write. ``read_tables`` merges base and layers. Every
few runs the stock reached so far is written as a table of its own, so a run
reads a bounded number of layers.

A run counts once its note exists, which is written last and names its folder
and the last keys given out. A restarted job goes on after the last note, so a
stopped run followed by a new one ends where one uninterrupted job would; so
does any split of the days into runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotmart.operators import orders
from slotmart.operators.update import keyed_update, put_rows
from slotmart.plans.marketplace import MARKETPLACE, ORDER_ARGS
from slotmart.schemas import PLACE_ORDER
from slotmart.sources.calls import CALL_ORDER, distinct_calls, read_calls
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_db

LAYER = (
    "CallID long, CalledAt timestamp_ntz, CustomerID long, ProductID long, Quantity int, Price decimal(10,2), "
    "KnownProduct boolean, Accepted boolean, Reason string, OrderID long, OrderItemID long, LogID long, StockAfter int"
)
STOCK = "ProductID long, StockQty int"
ROWS_PER_RANGE = 50_000  # order calls of a run that are decided in one task
NOTE = "first string, last string, path string, stock string, since int, OrderID long, OrderItemID long, LogID long"


@dataclass(frozen=True)
class Run:
    """What is known after a run: its days and layer, the last keys, and the newest stock table with the number of layers since."""

    first: str
    last: str
    path: str
    stock: str
    since: int
    OrderID: int
    OrderItemID: int
    LogID: int


def _finished(spark: SparkSession, folder: str) -> list[Run]:
    """Finished runs in the order of their days; of several attempts at the same days, one."""
    try:
        notes = spark.read.schema(NOTE).json(f"{folder}/notes/*").collect()
    except AnalysisException:
        return []
    found = {n["first"]: Run(**n.asDict()) for n in sorted(notes, key=lambda n: n["path"], reverse=True)}
    return [found[day] for day in sorted(found)]


def _changed_stock(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """(ProductID, StockQty) of every product whose stock the runs so far decided."""
    if not runs:
        return spark.createDataFrame([], STOCK)
    recent = [r.path for r in runs[len(runs) - runs[-1].since :]]
    older = spark.read.schema(STOCK).parquet(runs[-1].stock) if runs[-1].stock else None
    if not recent:
        return older
    known = spark.read.schema(LAYER).parquet(*recent).where("KnownProduct")
    newest = known.groupBy("ProductID").agg(F.max_by("StockAfter", F.struct(*CALL_ORDER)).alias("StockQty"))
    return put_rows(older, newest, "ProductID") if older else newest


def read_tables(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Products, orders and lines as the finished runs in ``folder`` left them, and the audit rows they added."""
    db, runs = read_db(spark, root, MARKETPLACE), _finished(spark, folder.rstrip("/"))
    paths = [r.path for r in runs]
    layers = spark.read.schema(LAYER).parquet(*paths) if paths else spark.createDataFrame([], LAYER)
    added = orders.added_rows(layers)
    return {
        "products": keyed_update(db["products"], _changed_stock(spark, runs), "ProductID", ["StockQty"]),
        "shop_orders": db["shop_orders"].unionByName(added["shop_orders"]),
        "order_lines": db["order_lines"].unionByName(added["order_lines"]),
        "audit_log": added["audit_log"],
    }


def run_days(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    deductions: int = 2,
    days_per_run: int = 1,
    most_runs: int | None = None,
    layers_per_stock: int = 16,
) -> DataFrame:
    """Apply the order calls day by day; returns the outcomes of all days done so far.

    ``folder`` keeps the layers; called again with it, the job goes on after the
    last finished run. ``most_runs`` ends it early.
    """
    folder = (folder or new_run_folder(spark, "place_orders_incremental")).rstrip("/")
    runs = _finished(spark, folder)
    db = read_db(spark, root, MARKETPLACE)
    # Only stock changes between runs. All else that decides a call is looked up once, and
    # the calls are written by calendar day, so that a run reads only its own days.
    by_day = f"{folder}/calls_by_day/{uuid.uuid4().hex[:12]}"
    calls = orders.order_requests(distinct_calls(read_calls(spark, root), PLACE_ORDER, ORDER_ARGS), db)
    calls = calls.withColumn("day", F.date_format("CalledAt", "yyyy-MM-dd"))
    if runs:
        calls = calls.where(F.col("day") > runs[-1].last)
    calls.repartition("day").write.partitionBy("day").parquet(by_day)
    # One row per calendar day: a short list.
    sizes = {r.day: r["count"] for r in spark.read.schema(calls.schema).parquet(by_day).groupBy("day").count().collect()}
    days = sorted(sizes)
    at = runs[-1] if runs else Run("", "", "", "", 0, orders.max_key(db["shop_orders"], "OrderID"), orders.max_key(db["order_lines"], "OrderItemID"), 0)
    for start in range(0, len(days), days_per_run)[:most_runs]:
        group = days[start : start + days_per_run]
        own = spark.read.schema(calls.drop("day").schema).parquet(*[f"{by_day}/day={d}" for d in group])
        if runs:
            # Not gathered to be sent to every task: over all runs that adds up.
            stock = _changed_stock(spark, runs).toDF("ProductID", "StartStock").hint("shuffle_hash")
            own = keyed_update(own, stock, "ProductID", ["StartStock"])
        ranges = 1 + sum(sizes[d] for d in group) // ROWS_PER_RANGE
        decided = orders.decide_orders(own, deductions, at.LogID, (at.OrderID, at.OrderItemID), ranges)
        path, seen = f"{folder}/layers/{group[0]}-{uuid.uuid4().hex[:12]}", Observation()
        layer = decided.select(*[c.split()[0] for c in LAYER.split(", ")])
        layer.observe(seen, *[F.max(c).alias(c) for c in ("OrderID", "OrderItemID", "LogID")]).write.parquet(path)
        keys = {k: v for k, v in seen.get.items() if v is not None}
        at = replace(at, first=group[0], last=group[-1], path=path, since=at.since + 1, **keys)
        if at.since == layers_per_stock:
            stock = f"{folder}/stock/{uuid.uuid4().hex[:12]}"
            _changed_stock(spark, [*runs, at]).write.parquet(stock)
            at = replace(at, stock=stock, since=0)
        note = spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in vars(at).items()])
        note.write.json(f"{folder}/notes/{uuid.uuid4().hex}")
        runs.append(at)
    if not runs:
        return spark.createDataFrame([], LAYER).select(*orders.OUTCOME)
    return spark.read.schema(LAYER).parquet(*[r.path for r in runs]).select(*orders.OUTCOME)


def place_orders_incremental(spark: SparkSession, root: str, folder: str | None = None, out: str | None = None) -> DataFrame:
    """Order admission one calendar day per run, each run continuing from the last.

    After the last day, the tables merged from all layers are written and published together.
    """
    folder = folder or new_run_folder(spark, "place_orders_incremental")
    outcomes = run_days(spark, root, folder)
    final = OutputFolder(spark, new_run_folder(spark, "place_orders_incremental_tables", out))
    for name, table in read_tables(spark, root, folder).items():
        final.write(name, table)
    final.publish()
    return outcomes
