"""Monthly figures about landed files and the daily peak, on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from farebox import queries
from farebox.plans import monitor
from farebox.plans.taxi import FHV, GREEN, GREEN_RAW, YELLOW, YELLOW_RAW
from tests.compare import duckdb_result

JAN = datetime(2025, 1, 6, 8)


def _rows(spark, schema, *rows):
    """Rows that name some columns; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_charges_count_copies_once_and_show_what_parts_leave_over(spark):
    paid = {"tpep_pickup_datetime": JAN, "fare_amount": 10.1, "tip_amount": 2.2, "Airport_fee": 1.75, "total_amount": 14.05}
    more = {**paid, "tip_amount": 3.2, "Airport_fee": None}
    refund = {"tpep_pickup_datetime": JAN, "fare_amount": -10.1, "total_amount": -10.1}
    yellow = _rows(spark, YELLOW_RAW, paid, paid, more, refund)
    green = _rows(spark, GREEN_RAW, {"lpep_pickup_datetime": datetime(2009, 12, 31, 23), "fare_amount": 5.0, "total_amount": 5.0})
    found = {r.feed: r for r in monitor.charge_breakdown_by_month({YELLOW: yellow, GREEN: green}).collect()}
    y, g = found["yellow"], found["green"]
    assert (y.year, y.month, y.trips, y.fare_amount, y.tip_amount, y.airport_fee, y.ehail_fee) == (2025, 1, 3, 10.1, 5.4, 1.75, None)
    assert (y.total_amount, y.unexplained, y.unexplained_trips) == (18.0, 0.75, 1)
    assert (g.year, g.month, g.trips, g.airport_fee, g.extra, g.unexplained, g.unexplained_trips) == (2009, 12, 1, None, None, 0.0, 0)


def test_profile_names_every_column_and_its_share_in_the_month_before(spark):
    schema = "dispatching_base_num string, pickup_datetime timestamp_ntz, `odd.name` double, empty string"
    march = datetime(2025, 3, 1)
    rows = [("B1", JAN, 2.5, None), ("b1", JAN, None, None), ("", march, -1.0, None), ("", march, 4.0, None)]
    found = {(r.month, r.column_name): r for r in monitor.landed_column_profile({FHV: spark.createDataFrame(rows, schema)}).collect()}
    assert len(found) == 8 and {r.rows for r in found.values()} == {2}
    odd = found[3, "odd.name"]
    assert (odd.filled, odd.filled_share, odd.filled_share_before, odd.low, odd.high, odd.distinct_values) == (2, 1.0, 0.5, -1.0, 4.0, 2)
    base = found[1, "dispatching_base_num"], found[3, "dispatching_base_num"]
    assert [(b.filled, b.low, b.distinct_values) for b in base] == [(2, None, 2), (2, None, 1)]
    empty = found[1, "empty"]
    assert (empty.filled, empty.filled_share_before, empty.low, empty.distinct_values) == (0, None, None, 0)


@pytest.mark.parametrize("column", ["total_amount", "tpep_pickup_datetime", "PULocationID"])
def test_profiled_distinct_values_are_close(spark, sf001, column):
    profile = queries.landed_column_profile(spark, sf001).where(f"feed = 'yellow' AND column_name = '{column}'").collect()
    exact = duckdb_result(
        sf001,
        f"SELECT year(tpep_pickup_datetime) AS y, month(tpep_pickup_datetime) AS m, count(DISTINCT {column}) AS n, count({column}) AS filled "
        "FROM yellow_tripdata GROUP BY ALL",
    )
    counts = {(r.y, r.m): (r.n, r.filled) for r in exact.itertuples()}
    assert {(r.year, r.month): r.filled for r in profile} == {month: filled for month, (_, filled) in counts.items()}
    far = [r for r in profile if abs(r.distinct_values - counts[r.year, r.month][0]) > 0.05 * counts[r.year, r.month][0]]
    assert len(far) <= 0.05 * len(profile)


def test_peak_counts_trips_past_midnight_and_none_that_just_ended(spark):
    at = lambda day, hour, minute=0: datetime(2025, 1, day, hour, minute)
    spans = [
        (at(1, 8), at(1, 9)),
        (at(1, 9), at(1, 10)),  # begins as the first ends
        (at(1, 9, 30), at(1, 9, 30)),  # no duration
        (at(1, 23), at(4, 0)),  # two whole days, over exactly at midnight
        (at(1, 23, 30), at(2, 0)),
        (at(6, 5), at(6, 6)),
    ]
    trips = spark.createDataFrame(spans, "pickup_datetime timestamp, dropoff_datetime timestamp")
    found = sorted(tuple(r) for r in monitor.peak_trips_under_way(trips).collect())
    assert found == [
        (date(2025, 1, 1), 2, at(1, 23, 30), 3.5),
        (date(2025, 1, 2), 1, at(2, 0), 24.0),
        (date(2025, 1, 3), 1, at(3, 0), 24.0),
        (date(2025, 1, 6), 1, at(6, 5), 1.0),
    ]
    assert monitor.peak_trips_under_way(trips.limit(0)).collect() == []
