-- trips_by_month_and_feed: expected result in DuckDB SQL over the trip views.
SELECT CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
       trip_type, count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue
FROM unified GROUP BY ALL ORDER BY year, month, trip_type
