"""Session settings the library relies on, and where it keeps durable state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every docpulse plan expects.  A repeated key inside one JSON object
# keeps its last value (as JSON readers usually do) instead of voiding the file.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Recommended settings for a new session: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "docpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for docpulse jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings docpulse plans depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh temporary folder; on a cluster the setting is required, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running docpulse jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docpulse-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/docpulse/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
