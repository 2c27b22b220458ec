"""The taxi feeds' configuration: raw schemas, name mappings, rules, keys and labels.

Everything taxi-specific that the generic operators need is declared here as data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feed schemas, as the landing folders receive them. The file source of a stream
# needs its schema up front.
YELLOW_RAW = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
)

GREEN_RAW = _schema(
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TimestampNTZType()),
    ("lpep_dropoff_datetime", TimestampNTZType()),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", LongType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", LongType()),
    ("trip_type", LongType()),
    ("congestion_surcharge", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
)

FHV_RAW = _schema(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropOff_datetime", TimestampNTZType()),
    ("PUlocationID", DoubleType()),
    ("DOlocationID", DoubleType()),
    ("SR_Flag", IntegerType()),
    ("Affiliated_base_number", StringType()),
)

# Zone reference file: a CSV with a header; every column is read as text.
ZONE_CSV = _schema(
    ("LocationID", StringType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

INGESTION = "ingestion_timestamp"

# The common trip schema of the clean and unified tables.
TRIP = _schema(
    ("vendor_id", IntegerType()),
    ("pickup_datetime", TimestampType()),
    ("dropoff_datetime", TimestampType()),
    ("pickup_location_id", IntegerType()),
    ("dropoff_location_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("total_amount", DoubleType()),
    (INGESTION, TimestampType()),
    ("ratecode_id", IntegerType()),
    ("trip_type", StringType()),
)
TRIP_COLUMNS = TRIP.fieldNames()

# The landed file that a stored row came from, kept beside the columns of bronze and clean tables.
SOURCE = "source_file"
SOURCE_FIELD = StructField(SOURCE, StringType(), True)

# Trip fact: keys and measures only.
FACT_COLUMNS = [
    "vendor_id",
    "date_key",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecode_id",
    "fare_amount",
    "trip_distance",
    "total_amount",
    "passenger_count",
]


class Feed:
    """One raw trip feed: its tag, raw schema, mapping onto TRIP and validation rules.

    TRIP fields without a source column in the raw schema become typed NULLs: for-hire
    trips have no vendor, passengers, distance, fare, total or rate code. ``trip_type``
    always holds the feed tag; the raw green column of that name is not carried.
    """

    def __init__(self, tag: str, raw: StructType, renames: dict[str, str], metered: bool):
        self.tag = tag
        self.raw = raw
        self.renames = renames
        self.metered = metered

    def rules(self, changed: Mapping[str, str] | None = None) -> list[tuple[str, object]]:
        """Named checks on the conformed columns, in the order they are reported.

        Metered feeds keep zero fares, distances and durations; for-hire trips need a
        dropoff strictly after pickup. A NULL in a compared column fails the check.

        ``changed`` gives SQL conditions that replace the checks of those names, in every feed
        that has them.
        """
        pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
        rules = [("time", dropoff > pickup)]
        if self.metered:
            rules = [
                ("fare", F.col("fare_amount") >= 0),
                ("distance", F.col("trip_distance") >= 0),
                ("time", dropoff >= pickup),
            ]
        return [(name, F.expr(changed[name]) if changed and name in changed else check) for name, check in rules]


YELLOW = Feed(
    "yellow",
    YELLOW_RAW,
    {
        "vendor_id": "VendorID",
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "ratecode_id": "RatecodeID",
    },
    metered=True,
)
GREEN = Feed(
    "green",
    GREEN_RAW,
    {
        "vendor_id": "VendorID",
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "ratecode_id": "RatecodeID",
    },
    metered=True,
)
FHV = Feed(
    "fhv",
    FHV_RAW,
    {
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropOff_datetime",
        "pickup_location_id": "PUlocationID",
        "dropoff_location_id": "DOlocationID",
    },
    metered=False,
)
FEEDS = (YELLOW, GREEN, FHV)

# A trip is identified by vendor, pickup and dropoff times and pickup zone; the dropoff
# zone and the feed are not part of it.
TRIP_KEY = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id"]

# Among rows with the same trip key, the one kept first by: load time, feed, dropoff
# zone, passengers, distance, fare, total and rate code, ascending with NULLs first.
SURVIVOR_ORDER = [
    INGESTION,
    "trip_type",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "ratecode_id",
]

# Meter vendor codes and their company names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

# Rate codes and their descriptions.
RATE_DESCRIPTIONS = {
    1: "Standard rate",
    2: "JFK Airport",
    3: "Newark Airport",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Rate codes of the airport flat fares.
AIRPORT_RATECODES = (2, 3)

ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]
