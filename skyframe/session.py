"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables (CSV sinks, merged tables, streaming
checkpoints) put them under the folder named by ``spark.checkpoint.dir``. On a
cluster that folder is shared storage (HDFS, object store) that survives the
loss of any executor; a machine-local temporary folder would not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skyframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediates and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    and also made the folder of ``DataFrame.checkpoint``. Only a session with
    a local master and no setting gets a fresh folder of its own, since there
    every executor shares the one machine; a cluster session without the
    setting raises, so no job falls back to a folder other machines cannot see.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example hdfs:///tmp/skyframe) before running jobs that write")
        path = tempfile.mkdtemp(prefix="skyframe-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet under the work folder and read back.

    Cuts the plan, and computes ``df`` once however many branches read it. The
    files are in shared storage, so they survive the loss of any executor.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
