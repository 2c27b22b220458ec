"""Structured Streaming jobs over the pipeline's tables.

Each job reads a table as a stream and runs until it has caught up (``availableNow``);
run it again to take in what has landed since. Progress and aggregation state live in
the job's checkpoint, so a stop and rerun never counts a row twice.

The merge of new trips may itself be stopped and rerun, and then rewrites its last batch
under new file names. Jobs over the unified trips therefore keep one output partition per
merged batch: whatever arrives names the batches to compute (again), each as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from farebox.functions import cents
from farebox.operators import lookup_join
from farebox.plans.refresh import UNIFIED_SCHEMA
from farebox.plans.taxi import FACT_COLUMNS, TRIP
from farebox.session import ROCKSDB_PROVIDER
from farebox.sources.batches import BatchTable, pack_batches, read_batches, read_layout
from farebox.sources.tables import COMPRESSION, read_rebuilt, read_table_stream, rebuild_table, run_until_caught_up


HOURLY_PICKUPS = StructType(
    [StructField("window_start", TimestampType()), StructField("window_end", TimestampType()), StructField("pickup_location_id", IntegerType())]
    + [StructField("trips", LongType()), StructField("batch_id", LongType())]
)


def _state_in_rocksdb(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (on local disk, checkpointed incrementally)
    rather than on the JVM heap. A query restarted from an existing checkpoint keeps the
    state store it was started with."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _run(stream: DataFrame, checkpoint: str, mode: str, handle) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def hourly_pickups(trips: DataFrame, *by: str) -> DataFrame:
    """Trips per pickup zone (and ``by``) in one-hour tumbling windows of pickup time.

    No watermark: a trip of any date updates its window, so nothing is dropped as late.
    """
    counts = trips.groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "pickup_location_id", *by).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pickup_location_id", "trips", *by
    )


def _follow_merged_batches(
    spark: SparkSession, unified: str, output: str, checkpoint: str, build: Callable[[DataFrame], DataFrame]
) -> None:
    """Keep in ``output``, partitioned by ``batch_id``, what ``build`` makes of each merged
    batch of the unified trips (``build`` keeps that column). Rows are written where ``build`` leaves them.

    Files replaced since they were noticed are skipped: their successors arrive as new.
    """

    def handle(arrived: DataFrame, _: int) -> None:
        # At most one value per merged batch since the last run.
        batches = [r.batch_id for r in arrived.select("batch_id").distinct().collect()]
        if not batches:
            return
        trips = spark.read.schema(UNIFIED_SCHEMA).parquet(unified).where(F.col("batch_id").isin(batches))
        (
            build(trips)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy("batch_id")
            .parquet(output)
        )

    files = spark.readStream.schema(UNIFIED_SCHEMA).option("ignoreMissingFiles", "true").parquet(unified)
    _run(files, checkpoint, "append", handle)


def run_hourly_pickups(spark: SparkSession, unified: str, output: str, checkpoint: str) -> None:
    """Keep the hourly pickup counts over every unified trip merged so far.

    ``output`` holds the counts of each merged batch; ``read_hourly_pickups`` adds them up.
    A month of new trips thus writes about a month of windows, not the whole history.
    """
    count = lambda trips: hourly_pickups(trips, "batch_id").hint("rebalance", "batch_id")
    _follow_merged_batches(spark, unified, output, checkpoint, count)


def _pickup_table(output: str) -> BatchTable:
    return BatchTable(output, HOURLY_PICKUPS, F.year("window_start") * 100 + F.month("window_start"))


def compact_hourly_pickups(spark: SparkSession, output: str) -> None:
    """Pack the counts of all batches but the newest, which may still be counted again."""
    table = _pickup_table(output)
    newest = table.batches(spark).agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    pack_batches(spark, "hourly_pickups", table, f"{output}_layout", newest - 1, ["window_start", "pickup_location_id"])


def read_hourly_pickups(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly pickup counts: per window and zone, the sum over all merged batches."""
    counts = read_batches(spark, "hourly_pickups", _pickup_table(output), read_layout(spark, f"{output}_layout"))
    return counts.groupBy("window_start", "window_end", "pickup_location_id").agg(F.sum("trips").alias("trips"))


def running_totals(cleans: list[DataFrame]) -> DataFrame:
    """Trips and exact fare revenue per feed."""
    trips = reduce(DataFrame.unionByName, cleans)
    totals = trips.groupBy("trip_type").agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("fare_amount")).alias("_cents"))
    return totals.select("trip_type", "trips", (F.col("_cents") / F.lit(100.0)).cast("double").alias("revenue"))


def run_running_totals(spark: SparkSession, clean_tables: list[str], output: str, checkpoint: str) -> None:
    """Keep ``output`` equal to the running totals over every clean row read so far."""
    _state_in_rocksdb(spark)
    cleans = [read_table_stream(spark, path, TRIP) for path in clean_tables]
    _run(running_totals(cleans), checkpoint, "complete", lambda df, _: rebuild_table(df, output))


def label_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with the borough and zone of their pickup and dropoff zone ids (the zone
    table is broadcast after its size check)."""
    out = lookup_join(trips, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"})
    return lookup_join(out, zones, "dropoff_location_id", "location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"})


def run_trip_zone_labels(spark: SparkSession, unified: str, zones: str, output: str, checkpoint: str) -> None:
    """Label each newly unified trip with the zone names current when it is labelled: the
    zone dimension is read afresh for every micro-batch. Output rows carry the ``batch_id``
    of their merge."""

    def label(trips: DataFrame) -> DataFrame:
        return label_with_zones(trips.select(*TRIP_LABEL_COLUMNS, "batch_id"), read_rebuilt(spark, zones))

    _follow_merged_batches(spark, unified, output, checkpoint, label)


# The trip columns carried by the labelled stream: the fact's keys and measures and the
# pickup time.
TRIP_LABEL_COLUMNS = ["pickup_datetime"] + [c for c in FACT_COLUMNS if c != "date_key"]
