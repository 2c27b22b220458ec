-- daily_trips_and_revenue: expected result in DuckDB SQL over the trip views.
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS distance
FROM unified WHERE pickup_datetime IS NOT NULL GROUP BY ALL
