"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI semantics with explicit IEEE division
# where wanted, UTC timestamps, and adaptive execution so joins of derived
# tables become broadcasts only when their measured size is small, shuffle
# partitions are coalesced, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "staffrate", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for stored tables, stream state and lineage cuts.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    configured = configured or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    folder = tempfile.mkdtemp(prefix="staffrate-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`run_folder` named for the current run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used for intermediates that a query reads several times: later reads do
    not re-run the plan that produced them, and a lost executor does not
    force that plan to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
