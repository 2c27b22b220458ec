-- average_speed_by_hour: expected result in DuckDB SQL over the trip views.
SELECT hour, trip_type, count(*) AS trips,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS miles,
       sum(s) / 3600.0 AS hours,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 / (sum(s) / 3600.0) AS DOUBLE) AS mph
FROM (SELECT CAST(hour(pickup_datetime) AS INT) AS hour, trip_type, trip_distance,
             epoch(dropoff_datetime) - epoch(pickup_datetime) AS s
      FROM unified)
WHERE trip_distance > 0 AND s > 0
GROUP BY hour, trip_type
