"""Session settings the pipeline relies on, and the shared work folder.

Trip times are wall-clock values without a zone. They are read as ``timestamp_ntz`` and
conformed to ``timestamp``; that cast, and every date or hour taken from it, uses the
session time zone. With UTC the wall-clock value is kept as is; in a zone with daylight
saving time a pickup at 02:30 on the spring-forward day would move to 03:30.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Spark's default type for times in Parquet files has no statistics to skip data by.
TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def build_session(master: str = "local[*]", app_name: str = "farebox", **conf: str) -> SparkSession:
    """A session with the settings the pipeline expects; extra settings pass through."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_wall_clock(spark: SparkSession) -> None:
    """Make timestamp casts and date parts keep wall-clock values (session zone UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def write_prunable_times(spark: SparkSession) -> None:
    """Write times so that readers of a time range skip the parts of files outside it."""
    if spark.conf.get(TIMESTAMP_TYPE) == "INT96":
        spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). It must be on storage every executor can reach,
    so there is no fallback to a local temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path all executors can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"
