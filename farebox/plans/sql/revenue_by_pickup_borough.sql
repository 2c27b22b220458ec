-- revenue_by_pickup_borough: expected result in DuckDB SQL over the trip views.
SELECT pickup_borough, count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 / count(fare_amount) AS DOUBLE) AS avg_fare
FROM trips_with_zone_names GROUP BY pickup_borough
