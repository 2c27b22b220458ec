"""Every query with a reference SQL file returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import os

import pytest

from farebox import queries
from farebox.plans.sql import names, reference_sql, with_views
from tests.compare import assert_same_rows, duckdb_result, rows, spark_rows


@pytest.mark.parametrize("name", names())
def test_matches_reference(spark, sf001, name):
    actual = getattr(queries, name)(spark, sf001)
    expected = duckdb_result(sf001, reference_sql(name))
    assert list(expected.columns) == actual.columns
    assert_same_rows(spark_rows(actual), rows(expected))


@pytest.mark.parametrize("name", names())
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    """The same on the small tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    actual = getattr(queries, name)(spark, folder)
    expected = duckdb_result(folder, reference_sql(name))
    assert_same_rows(spark_rows(actual), rows(expected))


# Queries whose rows carry the load time: compared on every other column.
WITHOUT_LOAD_TIME = {
    "land_yellow_trips": "SELECT * FROM yellow_tripdata",
    "land_green_trips": "SELECT * FROM green_tripdata",
    "land_fhv_trips": "SELECT * FROM fhv_tripdata",
    "clean_yellow_trips": "SELECT * FROM yellow_clean",
    "clean_green_trips": "SELECT * FROM green_clean",
    "clean_fhv_trips": "SELECT * FROM fhv_clean",
    "unified_trips": "SELECT * FROM unified",
    "duplicate_trips": """SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
          PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id
          ORDER BY trip_type, dropoff_location_id NULLS FIRST, passenger_count NULLS FIRST,
                   trip_distance NULLS FIRST, fare_amount NULLS FIRST, total_amount NULLS FIRST,
                   ratecode_id NULLS FIRST) AS rn
        FROM clean) WHERE rn > 1""",
    "rejected_trips": """SELECT VendorID AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
               CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
               CAST(PULocationID AS INT) AS pickup_location_id, CAST(DOLocationID AS INT) AS dropoff_location_id,
               CAST(trunc(passenger_count) AS INT) AS passenger_count, trip_distance, fare_amount, total_amount,
               CAST(RatecodeID AS INT) AS ratecode_id, 'yellow' AS trip_type,
               CASE WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare'
                    WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'distance' ELSE 'time' END AS reason
        FROM yellow_tripdata
        WHERE NOT coalesce(fare_amount >= 0 AND trip_distance >= 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime, false)
        UNION ALL
        SELECT VendorID, CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP),
               CAST(PULocationID AS INT), CAST(DOLocationID AS INT), CAST(trunc(passenger_count) AS INT),
               trip_distance, fare_amount, total_amount, CAST(RatecodeID AS INT), 'green',
               CASE WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare'
                    WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'distance' ELSE 'time' END
        FROM green_tripdata
        WHERE NOT coalesce(fare_amount >= 0 AND trip_distance >= 0 AND lpep_dropoff_datetime >= lpep_pickup_datetime, false)
        UNION ALL
        SELECT NULL, CAST(pickup_datetime AS TIMESTAMP), CAST(dropOff_datetime AS TIMESTAMP),
               CAST(trunc(PUlocationID) AS INT), CAST(trunc(DOlocationID) AS INT), NULL, NULL, NULL, NULL, NULL,
               'fhv', 'time'
        FROM fhv_tripdata WHERE NOT coalesce(dropOff_datetime > pickup_datetime, false)""",
}


@pytest.mark.parametrize("name", sorted(WITHOUT_LOAD_TIME))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_without_load_time(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    actual = getattr(queries, name)(spark, folder).drop("ingestion_timestamp")
    expected = duckdb_result(folder, with_views(WITHOUT_LOAD_TIME[name]))
    assert list(expected.columns) == actual.columns
    assert_same_rows(spark_rows(actual), rows(expected))
