-- orphan_zone_ids: expected result in DuckDB SQL over the trip views.
SELECT location_id, sum(p) AS pickups, sum(d) AS dropoffs FROM (
  SELECT pickup_location_id AS location_id, 1 AS p, 0 AS d FROM fact
  UNION ALL SELECT dropoff_location_id, 0, 1 FROM fact)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location_scd1)
GROUP BY location_id
