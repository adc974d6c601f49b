"""Spark session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces shuffle partitions at run time, skewed join partitions are split,
and the session time zone is pinned so timestamps without zone stay as they
are written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Partitioned writes with few partition values (is_current) keep one
    # open file per value instead of sorting every task's rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the scale settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_scale_settings(spark)
    return spark


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SCALE_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset on a
    local master (tests, a laptop) a fresh folder under the system temp
    directory is created and recorded in the session; on a cluster an unset
    checkpoint folder is an error, because a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder below the work root."""
    return f"{work_root(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"
