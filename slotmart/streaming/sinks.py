"""Stream sources and replay-safe sinks.

Streams read Parquet files with the declared schema. Sinks are either Spark's
own file sink (append-only tables; exactly once through its metadata log) or
an *upsert log* for running values: every micro-batch writes the absolute
values of the keys it changed into its own ``batch_id=<n>/attempt=<uuid>``
folder, then notes the attempt as finished. A batch that is replayed after a
restart writes a second attempt with the same rows; readers keep one finished
attempt per batch and, per key, the values of the latest batch. Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmart.operators.update import put_rows
from slotmart.schemas import TableSpec
from slotmart.sources.store import new_run_folder

FINISHED = "batch_id long, attempt string"
WHOLE = 16


def stream_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    name: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a table.

    With ``name`` the table is ``<folder>/<name>``, a single file or a folder of
    part files; else ``folder`` itself holds the files. ``max_files`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A stream takes a plain path for a folder only; a pattern matches a file as well.
    return reader.parquet(f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]" if name else folder)


class StreamRun:
    """Folders of one streaming job: its sinks and their checkpoints.

    Pass the same ``folder`` again to restart a stopped job from where it was.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_run_folder(spark, job)).rstrip("/")
        self._version: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/_checkpoints/{name}"

    def write_final(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table derived from the sinks as a new version and read it back.

        Every run of the job (a first run or a restart) writes its own version
        folder, named so that the newest sorts last.
        """
        if self._version is None:
            self._version = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/versions/{self._version}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over all data available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class UpsertLog:
    """Per-key absolute values written batch by batch, replay-safe."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        note = self.spark.createDataFrame([(batch_id, attempt)], FINISHED).coalesce(1)
        note.write.mode("append").json(f"{self.path}/_finished")

    def _log(self) -> DataFrame | None:
        """Every row of one finished attempt of every batch, or None before the first."""
        try:
            finished = self.spark.read.schema(FINISHED).json(f"{self.path}/_finished")
            log = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        # One row per micro-batch.
        attempts = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return log.join(F.broadcast(attempts), ["batch_id", "attempt"], "left_semi")

    def write_changes(self, changes: DataFrame, key: str, batch_id: int) -> None:
        """Write the keys that a batch changed; every ``WHOLE``-th batch writes all keys so far.

        So ``latest`` with ``before`` reads a bounded number of batches.
        """
        if (batch_id + 1) % WHOLE == 0:
            changes = put_rows(self.latest([key], before=batch_id), changes, key)
        self.write_batch(changes, batch_id)

    def latest(self, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Per key, the values written by the latest batch.

        With ``before``, those known when that batch began, of a log kept by ``write_changes``.
        """
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            log = log.where(F.col("batch_id").between(before // WHOLE * WHOLE - 1, before - 1))
        values = [c for c in self.schema.names if c not in keys]
        latest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def all_rows(self, batch_id: int | None = None) -> DataFrame:
        """Every row of all batches, or of one."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        if batch_id is not None:
            log = log.where(F.col("batch_id") == batch_id)
        return log.select(*self.schema.names)
