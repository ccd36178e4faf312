"""Where jobs write their results.

Parquet tables cannot be updated in place, so a job writes every table it
changes as a new version into a fresh run folder, then publishes the run by
writing a small manifest last. Readers only trust a run whose manifest exists,
so the tables of one run appear together or not at all. A job that stops part
way leaves an unpublished folder that nothing reads; running it again writes a
new folder. Nothing here deletes a path.

Run folders live under the session's checkpoint folder (``spark.checkpoint.dir``),
the shared folder that a cluster names for durable intermediate data, unless the
caller passes an explicit folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_published"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``. On a cluster it must be set, to a
    folder all executors share. Only a local-mode session, where driver and
    executors are one process on one machine, gets a fresh scratch folder
    when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotmart-checkpoints-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that all executors share"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of ``job``; ``out`` is used as the parent if given."""
    parent = out.rstrip("/") if out else f"{checkpoint_root(spark)}/slotmart-runs"
    return f"{parent}/{job}-{uuid.uuid4().hex[:12]}"


class OutputFolder:
    """A run folder: write tables, then publish them together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back."""
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path)
        self.written.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        rows = [F.struct(F.lit(n).alias("table"), F.lit(self.table_path(n)).alias("path")) for n in self.written]
        manifest = self.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
        manifest.write.mode("errorifexists").json(f"{self.path}/{MANIFEST}")

    def is_published(self) -> bool:
        return is_published(self.spark, self.path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


def is_published(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.json(f"{path.rstrip('/')}/{MANIFEST}").limit(1).collect()
        return True
    except AnalysisException:
        return False
