"""Upkeep of a warehouse between refreshes: small files, and landed files that were corrected."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.plans import gold, silver
from farebox.plans.analytics import summarize_fact
from farebox.plans.refresh import (
    Landing,
    Warehouse,
    build_trip_dimensions,
    pickup_month,
    read_clean,
    refresh,
    trip_codes,
)
from farebox.plans.taxi import FEEDS, SOURCE, TRIP_COLUMNS, TRIP_KEY, Feed
from farebox.sources.batches import Layout, count_files, pack_batches, read_batches, read_layout, replace_months, switch_layout

# Months follow from these; a sort by one column is much faster than by two.
PACKED = {"unified_trips": ["pickup_datetime"], "fact_trips": ["date_key"]}


def last_complete_batch(spark: SparkSession, wh: Warehouse) -> int:
    """The newest batch whose merge wrote every table, or -1. Codes come last; a batch that added
    no trip leaves duplicates only."""
    tables = wh.merged_tables
    newest = lambda name: tables[name].batches(spark).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    codes, duplicates = newest("trip_codes"), newest("duplicate_trips")
    added_none = duplicates > codes and tables["unified_trips"].batches(spark).where(F.col("batch_id") == duplicates).isEmpty()
    return duplicates if added_none else codes


def compact_trip_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Pack the small files of the unified trips and the fact; ``table_name``, ``rows``,
    ``files_before`` and ``files_after`` of each.

    Readers see a table's old files or its new ones. A merge that was stopped may write its batch
    again, so only complete batches are packed. Run it again after a stop, or at any time.
    """
    through = last_complete_batch(spark, wh)
    report = []
    for name, order in PACKED.items():
        table = wh.merged_tables[name]
        before = count_files(read_batches(spark, name, table, read_layout(spark, wh.layout)))
        pack_batches(spark, name, table, wh.layout, through, order)
        packed = read_batches(spark, name, table, read_layout(spark, wh.layout))
        report.append((name, packed.count(), before, count_files(packed)))
    schema = StructType([StructField("table_name", StringType())] + [StructField(c, LongType()) for c in ("rows", "files_before", "files_after")])
    return spark.createDataFrame(report, schema)


def replace_trip_file(spark: SparkSession, landing: Landing, warehouse_root: str, feed: Feed, file: str) -> Warehouse:
    """Load newly landed files, the corrected one among them, and take ``file`` back.

    Landed files are read once, so the corrected file lands under a name of its own. ``file`` is
    the old one's name, or as much of its path as tells it from others; a folder stands for all
    its files. Safe to run again at any point, also when all is done.
    """
    wh = refresh(spark, landing, warehouse_root)
    withdraw_trip_file(spark, wh, feed, file)
    build_trip_dimensions(spark, wh)
    return wh


def withdraw_trip_file(spark: SparkSession, wh: Warehouse, feed: Feed, file: str) -> None:
    """Take the trips of a landed file out of every table.

    Bronze and clean tables keep the rows, but readers leave them out. Of the merged tables only
    the months with the file's trips are written anew, and there only its trip keys are looked up
    again: a key that another row also has is kept with that row's values. One small write makes
    all of it count.
    """
    layout = read_layout(spark, wh.layout)
    named = F.concat(SOURCE, F.lit("/")).contains("/" + file.strip("/") + "/")
    landed = spark.read.parquet(wh.bronze(feed)).where(named).select(SOURCE).distinct()
    paths = sorted({r[0] for r in landed.collect()} - set(layout.withdrawn))
    if not paths:
        return
    lost = read_clean(spark, wh, feed).where(F.col(SOURCE).isin(paths)).select(*TRIP_KEY).distinct()
    # At most one value per calendar month in the file.
    months = sorted(r[0] for r in lost.select(pickup_month()).distinct().collect())
    remaining = replace(layout, withdrawn=[*layout.withdrawn, *paths])
    if months:
        remaining = _without_keys(spark, wh, remaining, lost, months)
    switch_layout(spark, wh.layout, remaining)


def _without_keys(spark: SparkSession, wh: Warehouse, layout: Layout, lost: DataFrame, months: list[int]) -> Layout:
    """Write ``months`` of all merged tables with the keys in ``lost`` elected among the files
    that remain in ``layout``."""
    tables, through = wh.merged_tables, last_complete_batch(spark, wh)
    lost = lost.select(*[F.col(k).alias(f"_lost_{k}") for k in TRIP_KEY])
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_lost_{k}")) for k in TRIP_KEY])
    clean = [
        rows.where(F.coalesce(~F.col(SOURCE).isin(layout.withdrawn), F.lit(True)) & _in_months("pickup_datetime", months)).select(*TRIP_COLUMNS)
        for rows in (read_clean(spark, wh, feed) for feed in FEEDS)
    ]
    others = silver.union_feeds(clean).join(lost, match, "left_semi")

    def rest(name: str) -> DataFrame:
        rows = read_batches(spark, name, tables[name], layout)
        rows = rows.where((F.col("batch_id") <= through) & _in_months("pickup_datetime", months))
        return rows.select(*TRIP_COLUMNS).join(lost, match, "left_anti")

    unified = rest("unified_trips").unionByName(silver.unify_trips([others])).withColumn("pickup_month", pickup_month())
    duplicates = rest("duplicate_trips").unionByName(silver.duplicate_trips([others]))
    trips = ["unified_trips", "duplicate_trips"]
    layout = replace_months(spark, {t: tables[t] for t in trips}, layout, through, months, dict(zip(trips, (unified, duplicates))))
    # The other tables follow from the trips just written.
    written = spark.read.schema(tables["unified_trips"].schema).parquet(layout.of("unified_trips")[-1].folder)
    fact = gold.fact_trips(written).withColumn("pickup_month", (F.col("date_key") / 100).cast("int"))
    derived = {"fact_trips": fact, "trip_summary": summarize_fact(fact), "trip_codes": trip_codes(written)}
    return replace_months(spark, {t: tables[t] for t in derived}, layout, through, months, derived)


def _in_months(ts: str, months: list[int]) -> Column:
    """Whether a time is in one of the months (yyyymm), as ranges that scans can skip files by."""
    start = lambda month: F.lit(f"{month // 100:04d}-{month % 100:02d}-01").cast("timestamp")
    ranges = [(F.col(ts) >= start(m)) & (F.col(ts) < start(m + 1 if m % 100 < 12 else m + 89)) for m in months]
    return reduce(lambda a, b: a | b, ranges)
