"""The whole pipeline over one load of every landed table, as lazy DataFrames.

A source folder holds each landed table as Parquet under its feed name
(``yellow_tripdata``, ``green_tripdata``, ``fhv_tripdata``, ``taxi_zone_lookup`` for
the zone snapshot lines, ``events`` for the user change feed). Nothing runs until a
query's result is used; Catalyst then plans bronze to gold as one job, pruning each scan
to the columns the query needs and pushing filters into the Parquet reader.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import gold, silver
from farebox.plans.taxi import FEEDS, FHV, GREEN, YELLOW, Feed

TABLE_NAMES = {
    "yellow": "yellow_tripdata",
    "green": "green_tripdata",
    "fhv": "fhv_tripdata",
    "zones": "taxi_zone_lookup",
    "events": "events",
}


def table_path(folder: str, name: str) -> str:
    """Path of a landed table in a source folder, by feed name or table name."""
    return f"{folder.rstrip('/')}/{TABLE_NAMES.get(name, name)}.parquet"


def landing_glob(folder: str, name: str) -> str:
    """Glob of a feed's files in a landing folder: the table name, then any suffix
    (``yellow_tripdata.parquet``, ``yellow_tripdata_2025-01.parquet``, ...)."""
    return f"{folder.rstrip('/')}/{TABLE_NAMES.get(name, name)}*.parquet"


class Replay:
    """Bronze, silver and gold tables of one load of ``folder``.

    ``load_time`` fixes the landing stamp; by default it is the query's current time.
    """

    def __init__(self, spark: SparkSession, folder: str, load_time: datetime | str | None = None):
        self.spark = spark
        self.folder = folder
        self.load_time = load_time

    def raw(self, name: str) -> DataFrame:
        """A landed table as read, all columns."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def bronze(self, feed: Feed) -> DataFrame:
        """A trip feed as landed: all source columns plus the load stamp."""
        return silver.stamp_ingestion(self.raw(feed.tag).select(*feed.raw.fieldNames()), self.load_time)

    def clean(self, feed: Feed) -> DataFrame:
        return silver.clean_trips(self.bronze(feed), feed)

    def rejected(self, feed: Feed) -> DataFrame:
        return silver.rejected_trips(self.bronze(feed), feed)

    @property
    def cleans(self) -> list[DataFrame]:
        return [self.clean(f) for f in FEEDS]

    @property
    def metered_cleans(self) -> list[DataFrame]:
        return [self.clean(YELLOW), self.clean(GREEN)]

    @cached_property
    def unified(self) -> DataFrame:
        """Deduplicated trips."""
        return silver.unify_trips(self.cleans)

    @property
    def duplicates(self) -> DataFrame:
        return silver.duplicate_trips(self.cleans)

    @property
    def fact(self) -> DataFrame:
        return gold.fact_trips(self.unified)

    @property
    def dim_vendor(self) -> DataFrame:
        return gold.dim_vendor(self.unified)

    @property
    def dim_ratecode(self) -> DataFrame:
        return gold.dim_ratecode(self.unified)

    @property
    def dim_datetime(self) -> DataFrame:
        return gold.dim_datetime(self.unified)

    @property
    def zone_lines(self) -> DataFrame:
        return gold.zone_lines_from_snapshots(self.raw("zones"))

    @property
    def zone_feed(self) -> DataFrame:
        return gold.zone_change_feed(self.zone_lines)

    @property
    def zones(self) -> DataFrame:
        """The current zone dimension (Type 1)."""
        return gold.dim_location_scd1(self.zone_feed)

    @property
    def zone_history(self) -> DataFrame:
        """The zone history (Type 2)."""
        return gold.dim_location_scd2(self.zone_feed)

    @property
    def bronzes(self) -> dict[str, DataFrame]:
        return {f.tag: self.bronze(f) for f in FEEDS}


__all__ = ["FHV", "GREEN", "YELLOW", "Replay", "landing_glob", "table_path"]
