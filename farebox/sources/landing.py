"""Landing of raw files: trip feeds as streams, zone snapshots into a change log.

Trip files are immutable once landed. The file stream source records every file it has
read in its checkpoint and never reads a path twice; ``maxFileAge`` is raised so that a
file landing with an old modification time is still read.

Zone reference files are small snapshots that may be rewritten in place. Each refresh
lists the whole landing folder and appends every snapshot, identified by file name and
modification time, that the change log does not hold yet, so a rewritten file adds its
new lines under its new time.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from farebox.operators import conform
from farebox.plans.silver import stamp_ingestion
from farebox.plans.taxi import INGESTION, SOURCE, ZONE_CSV
from farebox.sources.tables import append_stream, keep_readable, read_table, run_until_caught_up

# Files older than this are still considered new (the file source's default is 7 days).
MAX_FILE_AGE = "36500d"

# The zone change log: the four text columns, the file name and its landing time.
ZONE_LOG_SCHEMA = StructType(
    ZONE_CSV.fields + [StructField("file_name", StringType(), True), StructField(INGESTION, TimestampType(), True)]
)

# What Spark lists of a file; only the path is read.
_FILE_LIST = StructType(
    [StructField("path", StringType()), StructField("modificationTime", TimestampType()), StructField("length", LongType()), StructField("content", BinaryType())]
)


def trip_file_stream(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob; the file stream source does not
    take a single file) not yet read by the stream using this DataFrame, with every
    source column."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(source)


def stamped_trip_files(spark: SparkSession, source: str, schema: StructType, load_time: datetime | str | None = None) -> DataFrame:
    """New files of a trip feed with every source column, the path of each row's file and the
    load stamp (one value per micro-batch)."""
    rows = trip_file_stream(spark, source, schema).select("*", F.col("_metadata.file_path").alias(SOURCE))
    return stamp_ingestion(rows, load_time)


def land_trip_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    bronze: str,
    checkpoint: str,
    load_time: datetime | str | None = None,
) -> None:
    """Append the new files of a trip feed to its bronze table, stamped with the load time
    (one value per micro-batch)."""
    append_stream(stamped_trip_files(spark, source, schema, load_time).drop(SOURCE), bronze, checkpoint)


def land_drifted_files(spark: SparkSession, source: str, schema: StructType, bronze: str, checkpoint: str, max_files_per_load: int = 1000) -> None:
    """Append the new files of a feed to its bronze table in the columns of ``schema``, whatever
    columns, types and spellings each file has.

    A file stream tells which files are new. Their footers tell how they are laid out; files laid
    out alike are read and cast together. Columns are matched whatever their case, those that a
    file lacks are NULL, and a value that doesn't fit its column fails the load. Each load is a
    partition of its own, which a stopped load writes again. Read the table with
    ``read_drifted``.
    """

    def append(files: DataFrame, load: int) -> None:
        layouts: dict[str, list[str]] = {}
        for row in files.orderBy("path").collect():
            layouts.setdefault(spark.read.parquet(row.path).schema.json(), []).append(row.path)
        groups = [conform(spark.read.parquet(*paths), schema) for paths in layouts.values()]
        if groups:
            rows = stamp_ingestion(reduce(DataFrame.unionByName, groups)).withColumn("load", F.lit(load).cast("long"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(bronze)

    files = spark.readStream.format("binaryFile").schema(_FILE_LIST).option("maxFileAge", MAX_FILE_AGE)
    files = files.option("maxFilesPerTrigger", str(max_files_per_load)).load(source).select("path")
    query = files.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(query)


def read_drifted(spark: SparkSession, bronze: str, schema: StructType) -> DataFrame:
    """The rows that ``land_drifted_files`` landed, with their load time."""
    columns = StructType(schema.fields + [StructField(INGESTION, TimestampType(), True)])
    return read_table(spark, bronze, columns).select(*columns.fieldNames())


def read_zone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every zone CSV under ``folder``, as text, with its file's name and
    modification time as ``ingestion_timestamp``.

    Columns are matched to the header by name: a file whose header differs from
    ``LocationID, Borough, Zone, service_zone`` (reordered, renamed) fails the read.
    """
    lines = (
        spark.read.schema(ZONE_CSV)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(folder)
    )
    return lines.select(
        *ZONE_CSV.fieldNames(),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias(INGESTION),
    )


def append_new_snapshots(spark: SparkSession, lines: DataFrame, log: str) -> None:
    """Append to the zone change log the lines of snapshots it does not hold whole.

    A snapshot is a (file name, landing time) pair with a partition of its own. One with
    fewer lines in the log than landed, as a stopped run may leave it, is written again.
    """
    snapshot = ["file_name", INGESTION]
    held = read_table(spark, log, ZONE_LOG_SCHEMA).groupBy(*snapshot).agg(F.count("*").alias("n"))
    landed = lines.groupBy(*snapshot).agg(F.count("*").alias("n"))
    missing = landed.join(held, [*snapshot, "n"], "left_anti")
    new = lines.join(missing, snapshot, "left_semi").select(*ZONE_LOG_SCHEMA.fieldNames(), F.xxhash64(*snapshot).alias("snapshot"))
    (
        new.hint("rebalance", "snapshot")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(log)
    )
    keep_readable(spark, log, new.schema)
