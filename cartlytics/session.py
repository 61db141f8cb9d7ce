"""Session settings and shared storage locations.

Every job writes its tables under one shared output root so that a lost
executor never takes state with it. The root comes from the session: the
``spark.cartlytics.output.dir`` setting when given, else a folder inside the
cluster's ``spark.checkpoint.dir``. Only when neither is set (a laptop or a
test) is a private scratch folder created.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cartlytics.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the library relies on: UTC wall clock, adaptive execution with
# skew-join splitting for hot customers, and Arrow for the pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced at run time towards this size, and scans
    # split parquet files at this size, so tasks stay well inside executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cartlytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session. Where it is unset, a local
    session gets a private scratch folder; on a cluster that is an error, since
    executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cartlytics-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        # The SparkContext's folder ends in a per-application id; share its parent.
        base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return base.rstrip("/") + "/cartlytics-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def folder_of_source(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for what a job keeps of one source, so that later runs find it.

    It is named by a digest of the whole location; two sources never share one.
    """
    location = source if "://" in source else os.path.abspath(source)
    return f"{output_root(spark)}/{job}/{hashlib.sha256(location.encode()).hexdigest()}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used for small derived tables (daily series, feature rows) that several
    fits and scorings read: they are computed once, and a lost executor
    re-reads them instead of replaying the scan and aggregation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
