"""Replay jobs: apply a whole call log to a domain's tables in call order.

Every call sees the effects of all earlier calls. All tables and the outcomes
are written to one run folder and published together by a manifest written
last; a rerun after a stop writes a new folder with the same content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.operators.replay import ClinicReplay, MarketplaceReplay, replay_clinic, replay_marketplace
from slotmart.operators.update import changed_rows
from slotmart.plans.clinic import CLINIC, TREATMENT_ARGS
from slotmart.plans.marketplace import (
    COMMISSION_ARGS,
    MARKETPLACE,
    ORDER_ARGS,
    PAYMENT_ARGS,
    REVIEW_ARGS,
)
from slotmart.schemas import CLINIC_CALLS, MARKETPLACE_CALLS, spec
from slotmart.sources.calls import distinct_calls, read_calls
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_db


def _marketplace(spark: SparkSession, root: str) -> tuple[MarketplaceReplay, dict[str, DataFrame]]:
    cols = list(dict.fromkeys([*ORDER_ARGS, *PAYMENT_ARGS, *REVIEW_ARGS, *COMMISSION_ARGS]))
    db = read_db(spark, root, MARKETPLACE)
    return replay_marketplace(distinct_calls(read_calls(spark, root), MARKETPLACE_CALLS, cols), db), db


def _clinic(spark: SparkSession, root: str) -> tuple[ClinicReplay, dict[str, DataFrame]]:
    db = read_db(spark, root, CLINIC)
    return replay_clinic(distinct_calls(read_calls(spark, root), CLINIC_CALLS, TREATMENT_ARGS), db), db


def _publish(spark: SparkSession, job: str, out: str | None, result: MarketplaceReplay | ClinicReplay) -> DataFrame:
    folder = OutputFolder(spark, new_run_folder(spark, job, out))
    outcomes = folder.write("outcomes", result.outcomes)
    for name, df in result.tables.items():
        folder.write(name, df)
    folder.publish()
    return outcomes


def marketplace_call_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every marketplace call in call order; report each call's outcome."""
    return _publish(spark, "marketplace_call_replay", out, _marketplace(spark, root)[0])


def clinic_call_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every clinic call in call order; report each call's outcome."""
    return _publish(spark, "clinic_call_replay", out, _clinic(spark, root)[0])


def write_back_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New and changed rows of every table after all calls, to update the operational database.

    Writes one folder per table with the rows as they are after the last call
    and their ``Change`` (INSERT or UPDATE), publishes them together, and
    returns TableName, RowKey and Change of every row. Only slots and products
    are compared with their first version; all other tables only grow, so their
    new rows are the change and the stored ones are not read again.
    """
    clinic, clinic_db = _clinic(spark, root)
    market, market_db = _marketplace(spark, root)
    changes = {
        name: changed_rows(db[name], result.tables[name], spec(name).key)
        for name, result, db in (("doctor_slots", clinic, clinic_db), ("products", market, market_db))
    }
    for name, rows in {**clinic.added, **market.added}.items():
        changes[name] = rows.withColumn("Change", F.lit("INSERT"))
    folder = OutputFolder(spark, new_run_folder(spark, "write_back_changes", out))
    listed = [
        folder.write(name, rows).select(
            F.lit(name).alias("TableName"), F.col(spec(name).key).alias("RowKey"), "Change"
        )
        for name, rows in changes.items()
    ]
    folder.publish()
    return reduce(DataFrame.unionByName, listed)
