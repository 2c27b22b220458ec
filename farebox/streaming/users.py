"""The user history kept up to date batch by batch as change events arrive.

Each batch of events writes, under its own number:

- its events to a log, and those without a user or a time to a quarantine table;
- the whole new history of every user that it names, from all their events in the log.

A user's history is the one that the last batch naming them wrote, so other users' rows are
neither read for writing nor written again, and a late event finds its place among older
ones. A batch run again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from farebox.operators.scd import END, START
from farebox.plans.users import unplaced_events, user_change_feed, user_status_scd2
from farebox.sources.tables import read_table, read_table_stream, run_until_caught_up

HISTORY = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("status", StringType(), True),
        StructField("tier", IntegerType(), True),
        StructField(START, TimestampType(), True),
        StructField(END, TimestampType(), True),
        StructField("batch_id", LongType(), True),
    ]
)


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance")
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def apply_changes(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the tables under ``root`` up to date with one batch of events."""
    _write_batch(unplaced_events(batch), f"{root}/quarantine", batch_id)
    placed = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    _write_batch(placed, f"{root}/events", batch_id)
    log = read_table(spark, f"{root}/events", StructType([*batch.schema.fields, HISTORY["batch_id"]])).where(F.col("batch_id") <= batch_id)
    named = log.where(F.col("batch_id") == batch_id).select("user_id").distinct()
    _write_batch(user_status_scd2(user_change_feed(log.join(named, "user_id", "left_semi"))), f"{root}/history", batch_id)


def run_user_changes(spark: SparkSession, source: str, schema: StructType, root: str, max_files_per_batch: int | None = None) -> None:
    """Apply the event files under ``source`` (a folder or a glob) that have arrived since the
    last run."""
    query = (
        read_table_stream(spark, source, schema, max_files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: apply_changes(spark, root, batch, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every user's versions, as of the last batch that named the user."""
    history = read_table(spark, f"{root}/history", HISTORY)
    latest = history.groupBy(F.col("user_id").alias("_user")).agg(F.max("batch_id").alias("_batch"))
    current = history.join(latest, (F.col("user_id") == F.col("_user")) & (F.col("batch_id") == F.col("_batch")))
    return current.select(*HISTORY.fieldNames()[:-1])
