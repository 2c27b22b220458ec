"""Reading and writing pipeline tables on shared storage.

Streamed tables use Spark's Parquet file sink: each micro-batch commits its files to the
table's ``_spark_metadata`` log together with the query checkpoint, so a stop at any
point followed by a rerun neither loses nor doubles rows, and readers (batch or stream)
see only committed files. Rebuilt tables are written whole by a batch job, each time to a new
folder, and a small log says which one serves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException


# Trips take about a fifth less room than with Spark's default.
COMPRESSION = "zstd"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop;
    re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def start_append(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start appending a streaming DataFrame to the Parquet table at ``path`` until it
    has caught up with its sources, resuming from ``checkpoint``."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("compression", COMPRESSION)
        .trigger(availableNow=True)
        .start(path)
    )


def append_stream(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a streaming DataFrame to a table until it has caught up, then return."""
    run_until_caught_up(start_append(df, path, checkpoint))


def append_streams(streams: list[tuple[DataFrame, str, str]]) -> None:
    """Run independent appends (DataFrame, path, checkpoint) side by side: all start
    at once, share the cluster, and the call returns when every one has caught up.
    The first failure is raised after all have stopped."""
    queries = [start_append(df, path, checkpoint) for df, path, checkpoint in streams]
    errors = []
    for query in queries:
        try:
            run_until_caught_up(query)
        except RuntimeError as error:
            errors.append(error)
    if errors:
        raise errors[0]


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None) -> DataFrame:
    """Rows appended to a table since this stream's last run (a streaming DataFrame).

    ``max_files_per_batch`` bounds each micro-batch; a run that has more to read takes
    several micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no table yet: no folder, or one without files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A table's current contents; an empty DataFrame of ``schema`` if it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return False
    return True


# Which of several folders serves: the one with the highest number.
VERSIONS = StructType([StructField("number", LongType(), True), StructField("folder", StringType(), True)])


def serving_folder(spark: SparkSession, log: str) -> str | None:
    """The folder that ``log`` named last, if any."""
    return read_table(spark, log, VERSIONS).agg(F.max_by("folder", "number")).first()[0]


def switch_folder(spark: SparkSession, log: str, folder: str) -> None:
    """Let ``folder`` serve from now on, by appending one small file to ``log``."""
    last = read_table(spark, log, VERSIONS).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    append_table(spark.createDataFrame([(last + 1, folder)], VERSIONS).coalesce(1), log)


def rebuild_table(df: DataFrame, path: str) -> None:
    """Replace a table with ``df``, rebalanced into evenly sized files.

    The rows go to a folder of their own, and one small file, written last, makes them the
    table. Readers see the old rows or the new ones, on every kind of store, and a failed
    rebuild changes nothing, so ``df`` may read the table itself. Read it with
    ``read_rebuilt``. Replaced versions stay on disk for running readers; delete their folders
    when none is left.
    """
    folder = uuid.uuid4().hex[:12]
    df.hint("rebalance").write.parquet(f"{path}/versions/{folder}")
    switch_folder(df.sparkSession, f"{path}/log", folder)


def read_rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a table written by ``rebuild_table``."""
    folder = serving_folder(spark, f"{path}/log")
    if folder is None:
        raise FileNotFoundError(f"no rebuilt table at {path}")
    return spark.read.parquet(f"{path}/versions/{folder}")


def keep_readable(spark: SparkSession, path: str, schema: StructType) -> None:
    """Give a partitioned table without any partition yet a file without rows, which holds its
    schema until there is one."""
    if not table_exists(spark, path):
        append_table(spark.createDataFrame([], schema).coalesce(1), path)


def append_table(df: DataFrame, path: str) -> None:
    """Append a batch result to a table."""
    df.write.mode("append").parquet(path)
