"""Intermediate tables of the corpus jobs, on storage that every executor can read."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from farebox.session import new_run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    What follows starts from the files, so a lost executor costs no earlier step. The
    folder is the one ``spark.checkpoint.dir`` names; only a local session without that
    setting gets a temporary folder of its own.
    """
    spark = df.sparkSession
    _ensure_shared_dir(spark)
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _ensure_shared_dir(spark: SparkSession) -> None:
    context = spark.sparkContext
    if not context.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if context.master.startswith("local") and not context.master.startswith("local-cluster"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
