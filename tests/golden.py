"""Hand-written trips and zone changes with known results.

All rows are made up for the tests. Trips come in two loads (stamped 2025-02-01 and
2025-03-01); zone lines in snapshots whose sequence is their landing day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.taxi import FHV_RAW, GREEN_RAW, YELLOW_RAW

LOADS = {1: datetime(2025, 2, 1), 2: datetime(2025, 3, 1)}

# id, load, feed, vendor, pickup, dropoff, pu zone, do zone, passengers, distance, fare, total, rate code
TRIPS = [
    ("t01", 1, "yellow", 1, "2025-01-15 08:00:00", "2025-01-15 08:20:00", 1, 2, 1.0, 2.5, 10.0, 13.0, 1),
    ("t02", 1, "yellow", 2, "2025-01-15 09:00:00", "2025-01-15 09:00:00", 2, 2, 1.0, 0.0, 0.0, 0.0, 1),
    ("t03", 1, "yellow", 1, "2025-01-15 10:00:00", "2025-01-15 10:10:00", 1, 2, 1.0, 1.0, -5.0, -5.0, 1),
    ("t04", 1, "yellow", 1, "2025-01-15 11:00:00", "2025-01-15 11:10:00", 1, 2, 1.0, -1.0, 5.0, 6.0, 1),
    ("t05", 1, "green", 2, "2025-01-15 12:00:00", "2025-01-15 11:59:00", 1, 2, 1.0, 1.0, 5.0, 6.0, 1),
    ("t06", 1, "green", 2, "2025-01-15 13:00:00", "2025-01-15 13:10:00", 1, 2, 1.0, 1.0, None, 6.0, 1),
    ("t07", 1, "yellow", 9, "2025-01-31 23:50:00", "2025-02-01 00:10:00", 999, 1, None, 4.0, 20.0, -1.0, 99),
    ("t08", 1, "green", 6, "2025-01-17 12:00:00", "2025-01-17 12:30:00", 3, 1, 1.9, 5.0, 30.0, 36.0, None),
    ("t09", 1, "fhv", None, "2025-01-17 13:00:00", "2025-01-17 13:15:00", None, 1, None, None, None, None, None),
    ("t10", 1, "fhv", None, "2025-01-17 13:00:00", "2025-01-17 13:15:00", None, 2, None, None, None, None, None),
    ("t11", 1, "fhv", None, "2025-01-17 14:00:00", "2025-01-17 14:00:00", 1, 2, None, None, None, None, None),
    ("t12", 2, "green", 1, "2025-01-15 08:00:00", "2025-01-15 08:20:00", 1, 3, 1.0, 2.5, 11.0, 14.0, 1),
    ("t13", 2, "yellow", 7, "2025-02-03 07:00:00", "2025-02-03 07:45:00", 1, 2, 2.0, 17.0, 70.0, 80.0, 2),
    ("t14", 2, "fhv", None, "2024-12-31 22:00:00", "2024-12-31 22:30:00", 3, 2, None, None, None, None, None),
]

# landing day, LocationID, Borough, Zone, service_zone (an empty field is None)
ZONE_CHANGES = [
    ("2025-01-01", "1", "North", "Harbor", "A"),
    ("2025-01-01", "2", "Central", "Midtown", "A"),
    ("2025-01-01", "3", "South", "Docks", None),
    ("2025-03-01", "1", "North", "Harbor", "A"),
    ("2025-03-01", "2", "Central", "Midtown Central", "A"),
    ("2025-03-01", "3", None, "Docks", "B"),
    ("2025-04-01", "1", None, None, None),
    ("2025-04-01", "2", "Central", "Midtown", "A"),
    ("2025-02-01", "1", "North", "Old Harbor", "A"),
]

ZONE_HISTORY = [
    (1, "North", "Harbor", "A", "2025-01-01", "2025-02-01"),
    (1, "North", "Old Harbor", "A", "2025-02-01", "2025-03-01"),
    (1, "North", "Harbor", "A", "2025-03-01", None),
    (2, "Central", "Midtown", "A", "2025-01-01", "2025-03-01"),
    (2, "Central", "Midtown Central", "A", "2025-03-01", "2025-04-01"),
    (2, "Central", "Midtown", "A", "2025-04-01", None),
    (3, "South", "Docks", None, "2025-01-01", "2025-03-01"),
    (3, "South", "Docks", "B", "2025-03-01", None),
]


def _ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def raw_trips(spark: SparkSession, feed: str, load: int | None = None) -> DataFrame:
    """The golden trips of one feed (and load) in that feed's raw schema, plus an extra
    unrelated column that landing must keep and cleaning must drop."""
    rows = [t for t in TRIPS if t[2] == feed and (load is None or t[1] == load)]
    out = []
    for (_id, _load, _feed, vendor, pickup, dropoff, pu, do, pax, dist, fare, total, rate) in rows:
        if feed == "fhv":
            out.append(("B00001", _ts(pickup), _ts(dropoff), None if pu is None else float(pu), float(do), None, "B00001"))
        elif feed == "yellow":
            out.append(
                (vendor, _ts(pickup), _ts(dropoff), pax, dist, rate, "N", pu, do, 1, fare, 0.0, 0.5, 0.0, 0.0, 1.0, total, 2.5, 0.0, 0.0)
            )
        else:
            out.append(
                (vendor, _ts(pickup), _ts(dropoff), "N", rate, pu, do, pax, dist, fare, 0.0, 0.5, 0.0, 0.0, None, 1.0, total, 1, 1, 2.5, 0.0)
            )
    schema = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}[feed]
    return spark.createDataFrame(out, schema)


def bronze_trips(spark: SparkSession, feed: str) -> DataFrame:
    """Both loads of a feed as landed, each stamped with its load time."""
    from farebox.plans.silver import stamp_ingestion

    first = stamp_ingestion(raw_trips(spark, feed, 1), LOADS[1])
    second = stamp_ingestion(raw_trips(spark, feed, 2), LOADS[2])
    return first.unionByName(second)


def zone_snapshots(spark: SparkSession, rows=ZONE_CHANGES) -> DataFrame:
    """Zone changes as replayed snapshot lines: one file per landing day."""
    return spark.createDataFrame(
        [(loc, b, z, s, f"zones_{day}.csv", datetime.fromisoformat(day)) for day, loc, b, z, s in rows],
        "LocationID string, Borough string, Zone string, service_zone string, file_name string, file_time timestamp_ntz",
    )
