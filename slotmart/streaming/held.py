"""Streams whose calls must be applied in call order although they arrive late.

A call counts as late when it reaches the log more than 24 hours after it was
made; late calls are rejected LATE and change nothing. Every other call may
still arrive up to 24 hours after it was made, so a call can only be applied
once the stream has seen a call received 24 hours after it: the *horizon*, the
largest ReceivedAt seen so far minus 24 hours, moves forward batch by batch.

Each micro-batch (``foreachBatch``) logs its arrivals, then *releases* the
held calls made at or before the horizon, in call order, applying them with
the batch operator to the state an earlier release published (stock and keys,
or slot flags and keys). That is the newest release made before all calls that
have just arrived. Usually it is the last one; if files arrive out of order it
can be an older one, and the releases after it are redone and no longer count.
Every release notes the one it builds on, so those that count are a chain.

A release writes its outcomes and new state into its own attempt folder and
publishes them with a manifest written last; a replayed batch finds its own
release already published and skips it, so restarts neither lose nor repeat
calls. When the stream has drained, the calls still held are released in one
final step. It stands apart from the chain: the next run on the same folder
releases those calls again, together with what has arrived since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.schemas import CALL_LOG
from slotmart.sources.store import OutputFolder
from slotmart.streaming.sinks import StreamRun, UpsertLog, run_available, stream_table

LATE = "LATE"
LATENESS = dt.timedelta(hours=24)
PROGRESS = "batch long, path string, previous string, horizon timestamp_ntz"


def _wall_clock(t: dt.datetime):
    """A timestamp without time zone, whatever the session's zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


IS_LATE = "ReceivedAt > CalledAt + INTERVAL 24 HOURS"

# apply(calls, state_folder_or_None, out_folder) -> writes "outcomes" and state tables
Apply = Callable[[DataFrame, OutputFolder | None, OutputFolder], None]


class HeldStream:
    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        call_type: str,
        columns: list[str],
        outcome_schema: T.StructType,
        apply: Apply,
        call_types: list[str] | None = None,
    ):
        self.spark = spark
        self.run = run
        self.call_types = call_types or [call_type]
        self.columns = list(dict.fromkeys(["CallID", "CalledAt", "ReceivedAt", *columns]))
        self.arrivals = UpsertLog(
            spark,
            run.path("arrivals"),
            T.StructType([f for f in CALL_LOG.schema.fields if f.name in self.columns]),
        )
        self.outcome_schema = outcome_schema
        self.apply = apply

    def _releases(self) -> list[Row]:
        """The published releases that count, oldest first: one short row per micro-batch."""
        attempts = self.run.path("releases/batch=*/attempt=*")
        try:
            published = self.spark.read.json(f"{attempts}/_published").where(F.col("table") == "progress")
            progress = self.spark.read.schema(PROGRESS).parquet(f"{attempts}/progress")
        except AnalysisException:
            return []
        published = published.select(F.regexp_extract("path", r"^(.*)/progress$", 1).alias("path"))
        by_path = {r.path: r for r in progress.join(published, "path", "left_semi").collect()}
        chain: list[Row] = []
        at = max(by_path.values(), key=lambda r: (r.batch, r.path), default=None)
        while at is not None:
            chain.append(at)
            at = by_path.get(at.previous)
        return chain[::-1]

    def _release(self, path: str, previous: Row | None, horizon: dt.datetime | None) -> OutputFolder:
        """Apply the calls after ``previous`` and up to ``horizon``, or all of them."""
        calls = self.arrivals.all_rows().where(f"NOT ({IS_LATE})")
        if previous is not None:
            calls = calls.where(F.col("CalledAt") > _wall_clock(previous.horizon))
        if horizon is not None:
            calls = calls.where(F.col("CalledAt") <= _wall_clock(horizon))
        out = OutputFolder(self.spark, f"{path}/attempt={uuid.uuid4().hex[:12]}")
        self.apply(calls, OutputFolder(self.spark, previous.path) if previous else None, out)
        return out

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        chain = self._releases()
        if chain and chain[-1].batch >= batch_id:
            return  # replayed after a restart
        self.arrivals.write_batch(batch, batch_id)
        latest = self.arrivals.all_rows().agg(F.max("ReceivedAt")).first()[0]
        if latest is None:
            return
        earliest = self.arrivals.all_rows(batch_id).where(f"NOT ({IS_LATE})").agg(F.min("CalledAt")).first()[0]
        while chain and earliest is not None and chain[-1].horizon >= earliest:
            chain.pop()
        previous = chain[-1] if chain else None
        horizon = latest - LATENESS
        out = self._release(self.run.path(f"releases/batch={batch_id}"), previous, horizon)
        progress = [(batch_id, out.path, previous.path if previous else None, horizon)]
        out.write("progress", self.spark.createDataFrame(progress, PROGRESS))
        out.publish()

    def run_stream(self, root: str, source: str | None, max_files: int | None) -> DataFrame:
        if source:
            calls = stream_table(self.spark, source, CALL_LOG, None, max_files)
        else:
            calls = stream_table(self.spark, root, CALL_LOG, "call_log.parquet", max_files)
        calls = (
            calls.where(F.col("CallType").isin(self.call_types))
            .select(*self.columns)
            .dropDuplicates(["CallID"])
        )
        run_available(calls.writeStream.foreachBatch(self._on_batch), self.run.checkpoint("calls"))
        chain = self._releases()
        self.drained = self._release(self.run.path("drained"), chain[-1] if chain else None, None)
        folders = [*(r.path for r in chain), self.drained.path]
        outcomes = self.spark.read.parquet(*(f"{path}/outcomes" for path in folders))
        late = self.arrivals.all_rows().where(IS_LATE)
        rest = [
            (F.col(f.name) if f.name in late.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.outcome_schema.fields
            if f.name not in ("CallID", "Accepted", "Reason")
        ]
        late_rows = late.select(
            "CallID", F.lit(False).alias("Accepted"), F.lit(LATE).alias("Reason"), *rest
        )
        return outcomes.unionByName(late_rows.select(*outcomes.columns))

    def latest_state(self, name: str) -> DataFrame:
        """A table as the last run left it, with all calls applied."""
        return self.drained.read(name)
