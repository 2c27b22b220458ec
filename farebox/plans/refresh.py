"""The incremental refresh: newly landed files through bronze, silver and gold.

One call runs every stage in order, each resuming from its own checkpoint:

1. bronze: the new files of each trip feed, stamped with the load time (file streams);
   new zone snapshots appended to the zone change log (batch);
2. silver: each feed conformed and validated, rejects quarantined (streams from bronze);
3. merge: the clean feeds' new rows, micro-batch by micro-batch, deduplicated on the
   trip key against everything merged before and appended to the unified trips and the
   fact, the discarded copies to a side table, their trips and revenue to the dashboard
   summary, and the codes and dates that occur to a small log;
4. gold: the vendor, rate and date dimensions, rebuilt from that log; both zone
   dimensions, and the quarantine of zone lines without a valid id or in conflict,
   rebuilt from the zone change log (batch).

A stop at any point followed by a rerun gives the same tables as one uninterrupted run:
stream outputs commit together with their checkpoints, each merged micro-batch replaces
only the partitions of its own batch id, the zone log only takes rows it lacks, and the
dimensions are recomputed whole.

A full refresh (``rebuild_warehouse``) reads every landed file again into new tables under
the same root, with no checkpoints and no history. Readers and later refreshes move over to
them only once they are complete; until then, and after a stop, the old tables serve.
Changed cleaning rules (``reclean_warehouse``) take the same way, but start from the bronze tables,
which the new tables share with the old ones.

Deduplication keeps no per-key state between runs: the unified table, partitioned by
pickup month and sorted by pickup time, is the memory of what has been seen. A micro-batch
reads only the key columns of the months it touches, and there only the parts of files between
its own first and last pickup.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from farebox.functions import date_key
from farebox.operators.dedup import expand_counts
from farebox.plans import gold, silver
from farebox.plans.analytics import FACT_KEYS, summarize_fact
from farebox.plans.taxi import FACT_COLUMNS, FEEDS, INGESTION, SOURCE, SOURCE_FIELD, SURVIVOR_ORDER, TRIP, TRIP_COLUMNS, TRIP_KEY, Feed
from farebox.session import use_wall_clock, write_prunable_times
from farebox.sources.batches import BatchTable, Layout, read_batches, read_layout, switch_layout
from farebox.sources.landing import ZONE_LOG_SCHEMA, append_new_snapshots, read_zone_files, stamped_trip_files
from farebox.sources.tables import (
    COMPRESSION,
    append_streams,
    read_table,
    read_table_stream,
    rebuild_table,
    run_until_caught_up,
    serving_folder,
    switch_folder,
)

# Dimensions of the codes and dates that occur in the unified trips.
TRIP_DIMENSIONS = {"dim_vendor": gold.dim_vendor, "dim_ratecode": gold.dim_ratecode, "dim_datetime": gold.dim_datetime}

# What those dimensions need of the trips: the distinct codes and pickup days of each batch.
TRIP_CODES = StructType(
    [
        StructField("vendor_id", IntegerType(), True),
        StructField("ratecode_id", IntegerType(), True),
        StructField("pickup_datetime", TimestampType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

# The dashboard summary: per merged batch and combination of fact keys, trips and revenue.
TRIP_SUMMARY = StructType(
    [StructField(key, IntegerType(), True) for key in FACT_KEYS]
    + [StructField("trips", LongType(), True), StructField("fare_amount", DoubleType(), True), StructField("batch_id", LongType(), True)]
)

# The unified table as stored: the trip columns and its two partition columns.
UNIFIED_SCHEMA = StructType(
    TRIP.fields + [StructField("batch_id", LongType(), True), StructField("pickup_month", IntegerType(), True)]
)


# The fact, the discarded duplicates, and the clean trips of a feed as stored.
_CENTRAL = {f.name: f for f in [*TRIP.fields, StructField("date_key", IntegerType(), True)]}
FACT_SCHEMA = StructType([_CENTRAL[c] for c in FACT_COLUMNS] + UNIFIED_SCHEMA.fields[-2:])
DUPLICATES_SCHEMA = StructType(TRIP.fields + [StructField("batch_id", LongType(), True)])
STORED_TRIP = StructType(TRIP.fields + [SOURCE_FIELD])


@dataclass(frozen=True)
class Landing:
    """Where raw files land: one Parquet folder (or glob) per trip feed, and the zone
    snapshots either as a folder of CSV files or as a table of replayed snapshot lines
    (``LocationID, Borough, Zone, service_zone, file_name, file_time``)."""

    yellow: str
    green: str
    fhv: str
    zone_csv: str | None = None
    zone_snapshots: str | None = None

    def feed(self, feed: Feed) -> str:
        return getattr(self, feed.tag)


class Warehouse:
    """Table and checkpoint paths under one root folder.

    ``bronze_root`` names the root that holds the bronze tables, if it is another one, and
    ``changed_rules`` the cleaning rules that differ from the feeds' own (see ``Feed.rules``)."""

    def __init__(self, root: str, bronze_root: str | None = None, changed_rules: Mapping[str, str] | None = None):
        self.root = root.rstrip("/")
        self.bronze_root = (bronze_root or root).rstrip("/")
        self.changed_rules = dict(changed_rules or {})

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def bronze(self, feed: Feed) -> str:
        return f"{self.bronze_root}/bronze/{feed.tag}_trips"

    def bronze_checkpoint(self, feed: Feed) -> str:
        return f"{self.bronze_root}/_checkpoints/bronze_{feed.tag}"

    def clean(self, feed: Feed) -> str:
        return self.path("silver", f"{feed.tag}_trips_clean")

    def rejected(self, feed: Feed) -> str:
        return self.path("silver", f"{feed.tag}_trips_rejected")

    @property
    def zone_log(self) -> str:
        return f"{self.bronze_root}/bronze/zone_lookup"

    @property
    def unified(self) -> str:
        return self.path("silver", "unified_trips")

    @property
    def trip_codes(self) -> str:
        return self.path("silver", "trip_codes")

    @property
    def duplicates(self) -> str:
        return self.path("silver", "duplicate_trips")

    @property
    def zone_rejects(self) -> str:
        return self.path("silver", "zone_lookup_rejects")

    @property
    def fact(self) -> str:
        return self.path("gold", "fact_trips")

    @property
    def trip_summary(self) -> str:
        return self.path("gold", "trip_summary")

    @property
    def layout(self) -> str:
        """The log of what counts in the tables that grow by merged batches."""
        return self.path("layout", "log")

    @property
    def merged_tables(self) -> dict[str, BatchTable]:
        """The tables that each merged batch adds to."""
        day_month = (F.col("date_key") / 100).cast("int")
        return {
            "unified_trips": BatchTable(self.unified, UNIFIED_SCHEMA, F.col("pickup_month")),
            "fact_trips": BatchTable(self.fact, FACT_SCHEMA, F.col("pickup_month")),
            "duplicate_trips": BatchTable(self.duplicates, DUPLICATES_SCHEMA, pickup_month()),
            "trip_summary": BatchTable(self.trip_summary, TRIP_SUMMARY, day_month),
            "trip_codes": BatchTable(self.trip_codes, TRIP_CODES, pickup_month()),
        }

    def gold(self, name: str) -> str:
        return self.path("gold", name)


def land(spark: SparkSession, landing: Landing, wh: Warehouse) -> None:
    """Bronze: new trip files of the three feeds (side by side) and new zone snapshots."""
    append_streams(
        [
            (stamped_trip_files(spark, landing.feed(feed), feed.raw), wh.bronze(feed), wh.bronze_checkpoint(feed))
            for feed in FEEDS
        ]
    )
    if landing.zone_csv:
        append_new_snapshots(spark, read_zone_files(spark, landing.zone_csv), wh.zone_log)
    if landing.zone_snapshots:
        lines = gold.zone_lines_from_snapshots(spark.read.parquet(landing.zone_snapshots))
        append_new_snapshots(spark, lines, wh.zone_log)


def _bronze_schema(feed: Feed) -> StructType:
    """A bronze table's schema: the raw columns, the row's file and the load stamp."""
    return StructType(feed.raw.fields + [SOURCE_FIELD, StructField(INGESTION, TimestampType(), True)])


def _of_live_files(rows: DataFrame, layout: Layout) -> DataFrame:
    """``rows`` without those of landed files taken back (rows that name no file stay)."""
    return rows.where(F.coalesce(~F.col(SOURCE).isin(layout.withdrawn), F.lit(True))) if layout.withdrawn else rows


def read_bronze(spark: SparkSession, wh: Warehouse, feed: Feed) -> DataFrame:
    """A feed's landed rows that count, with the file of each."""
    return _of_live_files(spark.read.schema(_bronze_schema(feed)).parquet(wh.bronze(feed)), read_layout(spark, wh.layout))


def read_clean(spark: SparkSession, wh: Warehouse, feed: Feed) -> DataFrame:
    """A feed's clean trips that count, with the file of each."""
    return _of_live_files(spark.read.schema(STORED_TRIP).parquet(wh.clean(feed)), read_layout(spark, wh.layout))


def read_rejected(spark: SparkSession, wh: Warehouse, feed: Feed) -> DataFrame:
    """A feed's rejected trips that count, with the file and the reason of each."""
    schema = StructType(STORED_TRIP.fields + [StructField("reason", StringType(), True)])
    return _of_live_files(spark.read.schema(schema).parquet(wh.rejected(feed)), read_layout(spark, wh.layout))


def clean(spark: SparkSession, wh: Warehouse, lenient: bool = False) -> None:
    """Silver: conform and validate each feed and quarantine its rejects, all six
    streams side by side. ``lenient`` casts values that do not fit to NULL instead of
    failing (see ``silver.conform_feed``)."""
    streams = []
    for feed in FEEDS:
        landed = lambda: read_table_stream(spark, wh.bronze(feed), _bronze_schema(feed))
        passed = silver.clean_trips(landed(), feed, lenient, STORED_TRIP, wh.changed_rules)
        failed = silver.rejected_trips(landed(), feed, lenient, STORED_TRIP, wh.changed_rules)
        streams.append((passed, wh.clean(feed), wh.checkpoint(f"clean_{feed.tag}")))
        streams.append((failed, wh.rejected(feed), wh.checkpoint(f"rejected_{feed.tag}")))
    append_streams(streams)


def pickup_month(ts: str = "pickup_datetime"):
    """The unified table's partition: the pickup month as the integer yyyymm."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def _write_batch(df: DataFrame, path: str, partitions: list[str], order: Sequence[str] = (), dealt: bool = False) -> None:
    """Write one micro-batch's rows, replacing only the partitions this batch produces
    (all carry its batch id), so a replayed batch rewrites instead of doubling.

    Rows are rebalanced by partition before the write: each pickup month's rows meet in
    few tasks (adaptive execution splits a large month into evenly sized pieces and
    packs small ones), instead of every task writing a small file into every month. ``dealt``
    rows lie that way already and are written where they are. Each file is sorted by ``order``.
    """
    rows = df if dealt else df.hint("rebalance", *partitions)
    (
        (rows.sortWithinPartitions(*partitions, *order) if order else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partitions)
        .parquet(path)
    )


def merge_batch(spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Deduplicate one micro-batch of clean trips against everything merged before.

    Of each trip key, the first row by the survivor order is kept, unless an earlier batch
    holds the key (NULL equals NULL). The kept trips are appended to the unified trips and to
    the fact, all other rows to the duplicates side table, the batch's trips and revenue per
    combination of fact keys to the dashboard summary, and the vendor codes, rate codes and days
    that occur to the log that the dimensions are built from.

    Trips cross the network once: they are dealt out by day, and all that follows works on them
    where they lie.
    """
    rows = _rank_batch(spark, wh, batch, batch_id)
    if rows is None:
        return
    # Kept for the passes below; a lost block is recomputed from the batch's source files.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = rows.where("kept")
        stored = [*TRIP_COLUMNS, "batch_id", "pickup_month"]
        _write_batch(kept.select(*stored), wh.unified, ["batch_id", "pickup_month"], ["pickup_datetime"], dealt=True)
        lost = rows.select(*TRIP_COLUMNS, "batch_id", (F.col("copies") - F.col("kept").cast("int")).alias("lost"))
        _write_batch(expand_counts(lost, "lost"), wh.duplicates, ["batch_id"])
        fact = gold.fact_trips(kept)
        tagged = lambda df: df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch(tagged(fact).withColumn("pickup_month", (F.col("date_key") / 100).cast("int")), wh.fact, ["batch_id", "pickup_month"], dealt=True)
        _write_batch(tagged(summarize_fact(fact)), wh.trip_summary, ["batch_id"], dealt=True)
        _write_batch(tagged(trip_codes(kept)), wh.trip_codes, ["batch_id"])
    finally:
        rows.unpersist()


def trip_codes(trips: DataFrame) -> DataFrame:
    """The vendor codes, rate codes and days that occur together in the trips."""
    day = F.date_trunc("day", "pickup_datetime").alias("pickup_datetime")
    return trips.select("vendor_id", "ratecode_id", day).distinct()


def merged_keys(
    spark: SparkSession, wh: Warehouse, months: list[int], before_batch: int, spans: Sequence[tuple[int, int]] = ()
) -> DataFrame:
    """Trip keys merged by batches before ``before_batch`` in the given pickup months,
    as ``_seen_<key>`` columns. Both conditions are on partition columns, so only those
    months' folders are listed and only the key columns are read.

    ``spans`` names the first and last pickup times of interest (microseconds since 1970).
    Files are sorted by pickup time, so what lies outside all spans is skipped."""
    history = _merged(spark, wh, "unified_trips").where(
        F.col("pickup_month").isin(months) & (F.col("batch_id") < before_batch)
    )
    if spans:
        moment = lambda micros: F.timestamp_micros(F.lit(micros))
        within = [F.col("pickup_datetime").between(moment(first), moment(last)) for first, last in spans]
        history = history.where(reduce(lambda a, b: a | b, within))
    return history.select(*[F.col(k).alias(f"_seen_{k}") for k in TRIP_KEY])


# A day with more trips than this in one batch is dealt out by trip, its copies counted before.
CROWDED_DAY = 5_000_000


def _rank_batch(spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """The batch's rows with their partition columns, how many ``copies`` each stands for and
    whether one of these is ``kept``; None if the batch holds no trip.

    Rows are dealt out by day, pickup zone and vendor. These are part of the trip key and of the
    fact's keys, so neither the choice per key nor the summary deals them out again. The keys of
    earlier batches come along and are first in their group."""
    pickup, day = F.unix_micros("pickup_datetime"), date_key("pickup_datetime")
    days = batch.groupBy(pickup_month().alias("month"), day.alias("day")).agg(
        F.min(pickup).alias("first"), F.max(pickup).alias("last"), F.count("*").alias("trips")
    )
    # Bounded: at most one row per calendar month present in the batch.
    months = days.groupBy("month").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("trips").alias("busiest")).collect()
    if not months:
        return None
    spans = [(r["first"], r["last"]) for r in months if r["first"] is not None]
    seen = merged_keys(spark, wh, [r["month"] for r in months], batch_id, spans)
    seen = seen.select(*[F.col(f"_seen_{k}").alias(k) for k in TRIP_KEY], F.lit(0).cast("long").alias("copies"))

    dealt_by = ["date_key", "pickup_location_id", "vendor_id"]
    trips = batch.select(*TRIP_COLUMNS)
    if max(r["busiest"] for r in months) > CROWDED_DAY:
        dealt_by += ["pickup_datetime", "dropoff_datetime"]
        trips = trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies"))
    else:
        trips = trips.withColumn("copies", F.lit(1).cast("long"))
    rows = trips.unionByName(seen, allowMissingColumns=True).withColumn("date_key", day).repartitionByRange(*dealt_by)
    # The sort compares the first column fastest, and pickup times leave few ties; days leave many.
    by_key = Window.partitionBy(*sorted(TRIP_KEY, key="pickup_datetime".__ne__), "date_key")
    rank = F.row_number().over(by_key.orderBy(F.col("copies") > 0, *SURVIVOR_ORDER))
    return (
        rows.withColumn("kept", rank == 1)
        .where("copies > 0")
        .withColumns({"pickup_month": pickup_month(), "batch_id": F.lit(batch_id).cast("long")})
    )


# Files of each clean feed per merge micro-batch: bounds the rows a batch deduplicates
# and keeps in memory or on local disk, so a backfill runs as a sequence of batches.
MERGE_MAX_FILES = 1000


def merge(spark: SparkSession, wh: Warehouse, max_files_per_batch: int = MERGE_MAX_FILES) -> None:
    """Union the clean feeds' new rows and merge them micro-batch by micro-batch into
    the unified trips and the fact.

    No watermark: a trip of any age is checked against the history of its own pickup
    month and is never dropped as late. No per-key state is kept between batches.
    """
    layout = read_layout(spark, wh.layout)
    feeds = [_of_live_files(read_table_stream(spark, wh.clean(feed), STORED_TRIP, max_files_per_batch), layout) for feed in FEEDS]
    feeds = [rows.select(*TRIP_COLUMNS) for rows in feeds]
    query = (
        reduce(DataFrame.unionByName, feeds)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_batch(spark, wh, batch, batch_id))
        .option("checkpointLocation", wh.checkpoint("merge"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def build_trip_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Gold: rebuild the vendor, rate and date dimensions from the codes and days of every
    merged batch (a few rows per day), so a corrected label reaches codes seen long ago."""
    codes = _merged(spark, wh, "trip_codes")
    for name, build in TRIP_DIMENSIONS.items():
        rebuild_table(build(codes), wh.gold(name))


def build_zone_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Gold: rebuild both zone dimensions from the whole zone change log (small: one
    line per zone per snapshot), so a late snapshot re-ranks."""
    lines = read_table(spark, wh.zone_log, ZONE_LOG_SCHEMA)
    rebuild_table(gold.zone_lookup_rejects(lines), wh.zone_rejects)
    feed = gold.zone_change_feed(lines)
    rebuild_table(gold.dim_location_scd1(feed), wh.gold("dim_location_scd1"))
    rebuild_table(gold.dim_location_scd2(feed), wh.gold("dim_location_scd2"))


def _merged(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return read_batches(spark, name, wh.merged_tables[name], read_layout(spark, wh.layout))


def read_unified(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The unified trips in the common trip schema."""
    return _merged(spark, wh, "unified_trips").select(*TRIP_COLUMNS)


def read_duplicates(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The clean trips that deduplication discarded."""
    return _merged(spark, wh, "duplicate_trips").select(*TRIP_COLUMNS)


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The trip fact (keys and measures)."""
    return _merged(spark, wh, "fact_trips").select(*FACT_COLUMNS)


def read_trip_summary(spark: SparkSession, wh: Warehouse, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Trips and fare revenue (``fare_amount``) per combination of fact keys: the summaries of
    all merged batches added up. The dashboard tables take it in place of the fact."""
    return summarize_fact(_merged(spark, wh, "trip_summary"), keys)


def refresh(
    spark: SparkSession,
    landing: Landing,
    warehouse_root: str,
    max_files_per_batch: int = MERGE_MAX_FILES,
    lenient: bool = False,
) -> Warehouse:
    """Carry newly landed files through every layer; safe to rerun at any point."""
    wh = current_warehouse(spark, warehouse_root)
    _refresh_tables(spark, landing, wh, max_files_per_batch, lenient)
    return wh


def _refresh_tables(spark: SparkSession, landing: Landing, wh: Warehouse, max_files_per_batch: int, lenient: bool) -> None:
    use_wall_clock(spark)
    write_prunable_times(spark)
    land(spark, landing, wh)
    _refresh_from_bronze(spark, wh, max_files_per_batch, lenient)


def _refresh_from_bronze(spark: SparkSession, wh: Warehouse, max_files_per_batch: int, lenient: bool) -> None:
    clean(spark, wh, lenient)
    merge(spark, wh, max_files_per_batch)
    build_trip_dimensions(spark, wh)
    build_zone_dimensions(spark, wh)


# Kept with each set of rebuilt tables: the rebuild that holds their bronze tables (NULL: the
# root itself) and the changed cleaning rules.
SETTINGS = "bronze_rebuild string, changed_rules map<string, string>"


def _completed_rebuilds(root: str) -> str:
    return Warehouse(root).path("rebuilds", "completed")


def _rebuild_root(root: str, folder: str | None) -> str:
    return Warehouse(root).path("rebuilds", folder) if folder else Warehouse(root).root


def current_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The tables that serve under ``root``: those of the last completed full refresh or change of
    rules, or the ones directly in ``root`` if there was none."""
    folder = serving_folder(spark, _completed_rebuilds(root))
    if not folder:
        return Warehouse(root)
    own = _rebuild_root(root, folder)
    settings = read_table(spark, f"{own}/settings", StructType.fromDDL(SETTINGS)).first()
    return Warehouse(own, _rebuild_root(root, settings.bronze_rebuild), settings.changed_rules) if settings else Warehouse(own)


def _new_rebuild(spark: SparkSession, root: str, folder: str, bronze_root: str, changed_rules: Mapping[str, str], withdrawn: list[str]) -> Warehouse:
    """Empty tables for a rebuild, with all that later refreshes must know of it."""
    wh = Warehouse(_rebuild_root(root, folder), bronze_root, changed_rules)
    bronze_rebuild = None if wh.bronze_root == Warehouse(root).root else wh.bronze_root.rsplit("/", 1)[1]
    settings = spark.createDataFrame([(bronze_rebuild, wh.changed_rules)], SETTINGS)
    settings.coalesce(1).write.parquet(f"{wh.root}/settings")
    switch_layout(spark, wh.layout, Layout(withdrawn=withdrawn))
    return wh


def rebuild_warehouse(
    spark: SparkSession,
    landing: Landing,
    warehouse_root: str,
    max_files_per_batch: int = MERGE_MAX_FILES,
    lenient: bool = False,
) -> Warehouse:
    """Full refresh: build every table anew from all landed files and let the new tables
    serve from then on.

    One small file, written last, switches all tables at once. Replaced tables stay on
    disk, so running readers finish; delete their folders when none is left.

    The zone change log is carried over, as a zone file may have been rewritten since it was
    read. Landed trip files that were taken back stay so, and changed cleaning rules stay changed.
    """
    folder = uuid.uuid4().hex[:12]
    current = current_warehouse(spark, warehouse_root)
    withdrawn = read_layout(spark, current.layout).withdrawn
    wh = _new_rebuild(spark, warehouse_root, folder, _rebuild_root(warehouse_root, folder), current.changed_rules, withdrawn)
    append_new_snapshots(spark, read_table(spark, current.zone_log, ZONE_LOG_SCHEMA).select(*ZONE_LOG_SCHEMA.fieldNames()), wh.zone_log)
    _refresh_tables(spark, landing, wh, max_files_per_batch, lenient)
    switch_folder(spark, _completed_rebuilds(warehouse_root), folder)
    return wh


def reclean_warehouse(
    spark: SparkSession,
    warehouse_root: str,
    changed_rules: Mapping[str, str],
    max_files_per_batch: int = MERGE_MAX_FILES,
    lenient: bool = False,
) -> Warehouse:
    """Apply changed cleaning rules to every stored trip, and to those that land later.

    ``changed_rules`` maps names of rules to SQL conditions over the common trip columns, for
    example ``{"distance": "trip_distance > 0"}``; rules that it doesn't name are the feeds' own, so
    ``{}`` takes all changes back. Landed files aren't read, as they may be gone: all other tables
    are built anew from the bronze tables, which stay in use, and rows keep their load time. A trip
    whose kept row now fails is kept with the values of another row that passes, if there is one.

    The new tables serve once all are complete. After a stop, run it again. Nothing happens if the
    rules are in force already.
    """
    known = {name for feed in FEEDS for name, _ in feed.rules()}
    if unknown := set(changed_rules) - known:
        raise ValueError(f"no such cleaning rules: {sorted(unknown)}; there are {sorted(known)}")
    current = current_warehouse(spark, warehouse_root)
    if current.changed_rules == dict(changed_rules):
        return current
    use_wall_clock(spark)
    write_prunable_times(spark)
    folder = uuid.uuid4().hex[:12]
    wh = _new_rebuild(spark, warehouse_root, folder, current.bronze_root, changed_rules, read_layout(spark, current.layout).withdrawn)
    _refresh_from_bronze(spark, wh, max_files_per_batch, lenient)
    switch_folder(spark, _completed_rebuilds(warehouse_root), folder)
    return wh
