"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time; Arrow speeds up the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "spark.xdrlens.warehouse"

# Layout version of job folders.  Stream checkpoints and sink logs live in the
# job folders; a new layout starts them afresh instead of resuming state that
# an older release wrote in another format.
LAYOUT_VERSION = "v3"


def build_session(master: str | None = None, app_name: str = "xdrlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on for this session."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.xdrlens.warehouse`` or ``spark.checkpoint.dir``.  When
    neither is set, a local session gets a fresh folder of its own; a cluster
    session must name one, since a machine-local folder is not visible to
    executors.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (or spark.xdrlens.warehouse) to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="xdrlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(WAREHOUSE_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/checkpoints")


def job_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job over one input folder, inside the shared folder."""
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/xdrlens/{LAYOUT_VERSION}/{tag}/{job}"
