-- route_revenue: expected result in DuckDB SQL over the trip views.
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 / count(trip_distance) AS DOUBLE) AS avg_distance
FROM fact GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST LIMIT 20
