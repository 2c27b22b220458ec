"""Queries count long trips, refunds, late histories and rare groups, and fail loudly on
tables they can't read. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from farebox.plans import analytics, models, users
from farebox.sources.tables import read_table, table_exists

START = datetime(2026, 3, 2)
TRIP = "trip_type string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_location_id int, dropoff_location_id int, trip_distance double"


def trips(spark, rows):
    return spark.createDataFrame([("yellow", t, t + timedelta(minutes=m), 7, 8, d) for t, m, d in rows], TRIP)


def test_speed_counts_a_trip_of_150_miles(spark):
    rows = analytics.average_speed_by_hour(trips(spark, [(START, 180, 150.0), (START, 60, 10.0)])).collect()
    assert [(r.hour, r.trips, r.miles, r.mph) for r in rows] == [(0, 2, 160.0, 40.0)]


def test_tips_count_refunds(spark):
    schema = "tpep_pickup_datetime timestamp, payment_type long, fare_amount double, tip_amount double"
    rows = [(START, 1, 20.0, 5.0), (START, 1, -10.0, -1.0), (START, 2, 5.0, 0.0), (START, 2, -5.0, 0.0)]
    found = analytics.tip_rate_by_payment_type([("yellow", spark.createDataFrame(rows, schema))]).collect()
    assert {r.payment_type: (r.trips, r.fares, r.tips, r.tip_rate) for r in found} == {1: (2, 10.0, 4.0, 0.4), 2: (2, 0.0, 0.0, None)}


def test_forecast_follows_a_history_in_2026_and_sets_stray_dates_aside(spark):
    hourly = [(START + timedelta(hours=h), 5, 1.0) for h in range(14 * 24) for _ in range(2)]
    stray = [(datetime(2030, 1, 1), 5, 1.0), (datetime(2008, 1, 1), 5, 1.0)]
    found = models.demand_forecast_by_zone(trips(spark, hourly + stray)).collect()
    assert len(found) == 168 and {r.forecast_trips for r in found} == {2.0}
    assert min(r.forecast_hour for r in found) == START + timedelta(days=14)


def test_duration_is_predicted_from_few_trips(spark):
    found = models.trip_duration_model(trips(spark, [(START + timedelta(hours=h), 10, 1.0) for h in range(4)])).collect()
    assert found and all(r.predicted_minutes == 10.0 for r in found)


def test_long_sums_of_durations_do_not_overflow(spark):
    century = timedelta(days=36_500)
    old = spark.createDataFrame([("fhv", datetime(1900, 1, 1), datetime(1900, 1, 1) + century)], "trip_type string, pickup_datetime timestamp, dropoff_datetime timestamp")
    many = old.crossJoin(spark.range(4000)).drop("id")
    row = analytics.trip_duration_by_feed([many]).first()
    assert row.trips == 4000 and row.avg_minutes == century / timedelta(minutes=1)


def test_events_without_user_or_time_are_listed(spark):
    rows = [(1, 5, START, "click", 10.0), (2, None, START, "click", 10.0), (3, 5, None, "error", None), (4, None, None, None, None)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string, value double")
    assert {r.event_id: r.missing for r in users.unplaced_events(events).collect()} == {2: "user_id", 3: "ts", 4: "user_id, ts"}
    assert [r.event_id for r in users.user_change_feed(events).collect()] == [1]


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    schema = spark.range(1).schema
    assert read_table(spark, os.path.join(scratch_dir, "none"), schema).count() == 0
    assert not table_exists(spark, os.path.join(scratch_dir, "none"))
    broken = os.path.join(scratch_dir, "broken")
    pq.write_table(pa.table({"id": [1], "ID": [2]}), f"{broken}.parquet")
    for read in (lambda path: read_table(spark, path, schema), lambda path: table_exists(spark, path)):
        with pytest.raises(AnalysisException):
            read(f"{broken}.parquet")
