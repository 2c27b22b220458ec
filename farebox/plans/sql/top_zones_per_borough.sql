-- top_zones_per_borough: expected result in DuckDB SQL over the trip views.
SELECT * FROM (
  SELECT pickup_borough, pickup_location_id, pickup_zone, count(*) AS trips,
         CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC, pickup_location_id ASC NULLS LAST) AS INT) AS zone_rank
  FROM trips_with_zone_names WHERE pickup_borough IS NOT NULL
  GROUP BY pickup_borough, pickup_location_id, pickup_zone)
WHERE zone_rank <= 3
