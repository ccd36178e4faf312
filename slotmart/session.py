"""A SparkSession configured for these jobs.

On a cluster, pass the cluster's own settings; the defaults here suit a single
machine. ``spark.checkpoint.dir`` must name a folder all executors share; it is
only set here when the caller gives one and the session has none.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_SENT: set[str] = set()  # applications that have this package


def send_package(spark: SparkSession) -> None:
    """Give the session's tasks this package's code, once per application.

    Functions that run inside tasks are found there by import, so what a task
    process has built up (vocabularies, known parts of texts) is still there for
    its next task. Spark carries the archive to the executors, as it does for
    ``--py-files``; they need not have the package installed.
    """
    sc, package = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if sc.applicationId in _SENT or not os.path.isdir(package):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="slotmart-code-"), "slotmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if not name.endswith(".pyc"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SENT.add(sc.applicationId)


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName("slotmart")
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    send_package(spark)
    return spark
