"""Session helpers: a sensible builder and the shared output folder.

Jobs that persist results (clean tables, fitted models, logs) write under one
root.  The root is taken from the session: ``loadcast.output.dir`` if set,
otherwise the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
with neither setting gets a private temporary folder, so a cluster job never
writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "loadcast.output.dir"


def build_session(app_name: str = "loadcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session configured for loadcast jobs.

    Wall-clock timestamps are ``timestamp_ntz`` throughout, but the session
    zone is pinned to UTC so that no implicit conversion depends on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    current = _checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadcast-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for persisted job outputs (see module docstring)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/loadcast-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex[:16]}"
