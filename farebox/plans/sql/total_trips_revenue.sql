-- total_trips_revenue: expected result in DuckDB SQL over the trip views.
SELECT count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue FROM fact
