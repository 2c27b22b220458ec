"""Gold layer: the trip fact, code and date dimensions, and the zone dimensions.

The zone dimensions come from an append-only change log of every zone snapshot line;
Type 1 and Type 2 tables are derived from the whole log, so a late snapshot re-ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import code_label, date_key, date_of_key, date_parts, parse_int_id, weekday_name
from farebox.operators import (
    code_dimension,
    current_versions,
    date_dimension,
    lookup_join,
    scd_type1,
    scd_type2,
    versions_as_of,
)
from farebox.operators.scd import END, START
from farebox.plans.taxi import FACT_COLUMNS, INGESTION, RATE_DESCRIPTIONS, VENDOR_NAMES, ZONE_ATTRIBUTES

# ---------------------------------------------------------------- trips


def fact_trips(unified: DataFrame) -> DataFrame:
    """One fact row per unified trip: the date key, the natural keys and four measures.

    The dimension keys are natural (vendor, rate and zone codes, yyyymmdd dates) and the
    dimensions are built from the same trips or keep every zone ever seen, so looking
    them up would neither add, remove nor change a row; the fact is a projection. Trips that
    have a ``date_key`` keep it.
    """
    return unified.select(
        "vendor_id",
        "date_key" if "date_key" in unified.columns else date_key("pickup_datetime").alias("date_key"),
        "pickup_location_id",
        "dropoff_location_id",
        "ratecode_id",
        "fare_amount",
        "trip_distance",
        "total_amount",
        "passenger_count",
    )


def dim_vendor(unified: DataFrame) -> DataFrame:
    """Vendor codes that occur in the trips, with company names."""
    return code_dimension(unified, "vendor_id", VENDOR_NAMES, "vendor_name")


def dim_ratecode(unified: DataFrame) -> DataFrame:
    """Rate codes that occur in the trips, with descriptions."""
    return code_dimension(unified, "ratecode_id", RATE_DESCRIPTIONS, "rate_description")


def dim_datetime(unified: DataFrame) -> DataFrame:
    """Calendar days with at least one pickup."""
    return date_dimension(unified, "pickup_datetime")


# ---------------------------------------------------------------- zones


def zone_lines_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Zone lines of replayed snapshots: each line stamped with its file's landing time."""
    return snapshots.select(
        "LocationID",
        "Borough",
        "Zone",
        "service_zone",
        "file_name",
        F.col("file_time").cast("timestamp").alias(INGESTION),
    )


def zone_change_feed(lines: DataFrame) -> DataFrame:
    """Zone lines with an integer id (leading zeros and white space allowed), keyed by
    that id; attributes exactly as written. Lines without a valid id are left out."""
    return lines.select(
        parse_int_id("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        "service_zone",
        "file_name",
        INGESTION,
    ).where(F.col("location_id").isNotNull())


def zone_lookup_rejects(lines: DataFrame) -> DataFrame:
    """Zone lines kept out of the change feed or in conflict.

    ``bad_id``: the id is NULL, blank or not an integer. ``conflict``: the line's file
    holds another line for the same integer id with different attributes (exact repeats
    do not conflict). Conflicts are found by comparing the smallest and largest
    attribute tuple of each (file, id): no group is ever collected.
    """
    text = ["LocationID", "Borough", "Zone", "service_zone", "file_name"]
    parsed = lines.select(*text, INGESTION, parse_int_id("LocationID").alias("_id"))
    bad = parsed.where(F.col("_id").isNull()).select(*text, F.lit("bad_id").alias("reason"))
    attrs = F.struct("Borough", "Zone", "service_zone")
    snapshot = ["file_name", INGESTION, "_id"]
    conflicted = (
        parsed.where(F.col("_id").isNotNull())
        .groupBy(*snapshot)
        .agg(F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*snapshot)
    )
    conflicts = parsed.join(conflicted, snapshot, "left_semi").select(*text, F.lit("conflict").alias("reason"))
    return bad.unionByName(conflicts)


def dim_location_scd1(feed: DataFrame) -> DataFrame:
    """Current attributes of each zone id; a NULL in a later line never erases a value."""
    return scd_type1(feed, ["location_id"], INGESTION, ZONE_ATTRIBUTES, tie_breakers=["file_name"])


def dim_location_scd2(feed: DataFrame) -> DataFrame:
    """Versions of each zone id's borough, zone and service zone."""
    return scd_type2(feed, ["location_id"], INGESTION, ZONE_ATTRIBUTES, tie_breakers=["file_name"])


def current_zone_versions(history: DataFrame) -> DataFrame:
    """The open version of every zone id."""
    return current_versions(history).select("location_id", *ZONE_ATTRIBUTES, START)


def zone_as_of(history: DataFrame, moment: str = "2024-08-15 00:00:00") -> DataFrame:
    """Each zone id's version valid at ``moment`` (half-open intervals)."""
    return versions_as_of(history, moment).select("location_id", *ZONE_ATTRIBUTES, START)


def zone_version_counts(history: DataFrame) -> DataFrame:
    """Per zone id: number of versions, first and latest version start, current zone."""
    return history.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(START).alias("first_seen"),
        F.max(START).alias("last_change"),
        F.max_by("zone", F.when(F.col(END).isNull(), F.col(START))).alias("current_zone"),
    )


def zone_changes_per_file(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Per snapshot file: ids whose first version it opened (inserted), ids given a
    later version by it (changed), and its other valid ids (unchanged).

    A version starting at time t is opened by the last file in sequence order among the
    files landed at t that list the id, which is the greatest file name.
    """
    opener = feed.groupBy("location_id", F.col(INGESTION).alias(START)).agg(F.max("file_name").alias("file_name"))
    firsts = history.groupBy("location_id").agg(F.min(START).alias("_first"))
    opened = (
        history.select("location_id", START)
        .join(firsts, "location_id")
        .join(opener, ["location_id", START])
        .select("file_name", F.col(START).alias("file_time"), "location_id", (F.col(START) == F.col("_first")).alias("_inserted"))
    )
    listed = feed.select("file_name", F.col(INGESTION).alias("file_time"), "location_id").distinct()
    return (
        listed.join(opened, ["file_name", "file_time", "location_id"], "left")
        .groupBy("file_name", "file_time")
        .agg(
            F.count_if(F.col("_inserted")).alias("inserted"),
            F.count_if(~F.col("_inserted")).alias("changed"),
            F.count_if(F.col("_inserted").isNull()).alias("unchanged"),
        )
    )


# ---------------------------------------------------------------- labelled trips


def trips_with_zone_names(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Each fact row with the current borough and zone of its pickup and dropoff."""
    out = lookup_join(fact, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"})
    out = lookup_join(out, zones, "dropoff_location_id", "location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"})
    return out.select(*FACT_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def trips_enriched(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Each fact row with vendor name, rate description, date parts and zone labels.

    Vendor, rate and date labels follow from the row's own codes, so only zones are joined.
    """
    day = date_of_key("date_key")
    out = fact.select(
        "*",
        code_label("vendor_id", VENDOR_NAMES).alias("vendor_name"),
        code_label("ratecode_id", RATE_DESCRIPTIONS).alias("rate_description"),
        date_parts(day)["year"].alias("year"),
        date_parts(day)["month"].alias("month"),
        weekday_name(day).alias("weekday"),
    )
    out = lookup_join(out, zones, "pickup_location_id", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"})
    out = lookup_join(out, zones, "dropoff_location_id", "location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"})
    return out.select(
        *FACT_COLUMNS,
        "vendor_name",
        "rate_description",
        "year",
        "month",
        "weekday",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )
