"""Data reviews on hand-worked rows, all made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from farebox.plans import gold, review, silver
from farebox.plans.taxi import FEEDS
from tests.golden import bronze_trips, zone_snapshots

START = datetime(2025, 1, 6)
CLEAN = "trip_type string, vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_location_id int, dropoff_location_id int, ratecode_id int, trip_distance double, fare_amount double"


def test_duplicate_copies_per_feed_pair(spark):
    cleans = [silver.clean_trips(bronze_trips(spark, f.tag), f) for f in FEEDS]
    found = {(r.kept_feed, r.discarded_feed): (r.copies, r.shared_keys) for r in review.duplicate_copies_by_feed_pair(cleans).collect()}
    # A yellow trip sent again by the green feed, and two for-hire trips with one key.
    assert len(found) == 9
    assert {pair: n for pair, n in found.items() if n != (0, 0)} == {("yellow", "green"): (1, 1), ("green", "yellow"): (0, 1), ("fhv", "fhv"): (1, 1)}


def test_fare_outliers_use_exact_quartiles_of_each_direction(spark):
    def trip(pickup, dropoff, miles, fare):
        return ("green", 1, START, START + timedelta(minutes=9), pickup, dropoff, 1, miles, fare)

    usual = [trip(1, 2, 2.0, 2.0 * k) for k in (1, 2, 3, 4, 5, 6, 7)]
    # Quartiles 2 and 6, so limits -10 and 18 dollars a mile; the way back has its own range.
    rows = usual + [trip(1, 2, 1.0, 19.0)] * 1 + [trip(2, 1, 1.0, 19.0), trip(1, 2, 0.0, 50.0), trip(None, 2, 1.0, 5.0)]
    found = review.fare_outliers_by_route([spark.createDataFrame(rows, CLEAN)]).collect()
    assert [(r.pickup_location_id, r.fare_per_mile, r.low, r.high, r.route_trips) for r in found] == [(1, 19.0, -10.0, 18.0, 8)]


def test_a_route_of_equal_fares_lists_each_odd_trip_as_often_as_it_occurs(spark):
    row = ("yellow", 2, START, START, None, 7, 1, 1.0)
    rows = [(*row, 5.0)] * 20 + [(*row, 5.5)] * 2
    found = review.fare_outliers_by_route([spark.createDataFrame(rows, CLEAN)]).collect()
    assert [(r.fare_per_mile, r.low, r.high) for r in found] == [(5.5, 5.0, 5.0)] * 2


def test_zones_left_out_by_full_snapshots(spark):
    changes = [("2025-01-01", str(k), "North", f"Zone {k}", "A") for k in (1, 2, 3, 4)]
    changes += [("2025-02-01", "03", "North", "Zone 3", "A")]  # a correction: one of four
    changes += [("2025-03-01", str(k), "North", f"Zone {k}", "A") for k in (1, 2)]
    changes += [("2025-04-01", str(k), "North", f"Zone {k}", "A") for k in (1, 2, 4)]
    feed = gold.zone_change_feed(gold.zone_lines_from_snapshots(zone_snapshots(spark, changes)))
    rows = review.zone_history_gaps(feed, gold.dim_location_scd1(feed)).collect()
    found = {(r.file_name, r.location_id): (r.last_listed.month, r.next_listed and r.next_listed.month, r.zone) for r in rows}
    assert found == {
        ("zones_2025-03-01.csv", 3): (2, None, "Zone 3"),
        ("zones_2025-03-01.csv", 4): (1, 4, "Zone 4"),
        ("zones_2025-04-01.csv", 3): (2, None, "Zone 3"),
    }
