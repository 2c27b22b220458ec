-- fare_outliers_by_route: expected result in DuckDB SQL over the trip views.
WITH rated AS (
  SELECT *, fare_amount / trip_distance AS fare_per_mile
  FROM (SELECT * FROM yellow_clean UNION ALL SELECT * FROM green_clean)
  WHERE trip_distance > 0 AND isfinite(fare_amount / trip_distance)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY fare_per_mile) AS place,
         count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS route_trips
  FROM rated),
quartiles AS (
  SELECT *, max(fare_per_mile) FILTER (WHERE place = (route_trips + 3) // 4) OVER r AS q1,
         max(fare_per_mile) FILTER (WHERE place = (3 * route_trips + 3) // 4) OVER r AS q3
  FROM placed WINDOW r AS (PARTITION BY pickup_location_id, dropoff_location_id))
SELECT trip_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, ratecode_id,
       trip_distance, fare_amount, fare_per_mile, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high, route_trips
FROM quartiles
WHERE fare_per_mile < q1 - 3 * (q3 - q1) OR fare_per_mile > q3 + 3 * (q3 - q1)
