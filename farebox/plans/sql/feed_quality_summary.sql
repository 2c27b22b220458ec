-- feed_quality_summary: expected result in DuckDB SQL over the trip views.
WITH landed AS (
  SELECT 'yellow' AS feed, count(*) AS landed,
         count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount < 0) AS rejected_fare,
         count(*) FILTER (WHERE NOT (fare_amount IS NULL OR fare_amount < 0) AND (trip_distance IS NULL OR trip_distance < 0)) AS rejected_distance,
         count(*) FILTER (WHERE fare_amount >= 0 AND trip_distance >= 0 AND NOT coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS rejected_time
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', count(*),
         count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount < 0),
         count(*) FILTER (WHERE NOT (fare_amount IS NULL OR fare_amount < 0) AND (trip_distance IS NULL OR trip_distance < 0)),
         count(*) FILTER (WHERE fare_amount >= 0 AND trip_distance >= 0 AND NOT coalesce(lpep_dropoff_datetime >= lpep_pickup_datetime, false))
  FROM green_tripdata
  UNION ALL
  SELECT 'fhv', count(*), 0, 0, count(*) FILTER (WHERE NOT coalesce(dropOff_datetime > pickup_datetime, false))
  FROM fhv_tripdata)
SELECT l.feed, l.landed, l.rejected_fare, l.rejected_distance, l.rejected_time,
       l.landed - l.rejected_fare - l.rejected_distance - l.rejected_time AS clean,
       coalesce(u.n, 0) AS unified
FROM landed l LEFT JOIN (SELECT trip_type, count(*) AS n FROM unified GROUP BY 1) u ON u.trip_type = l.feed
