-- trips_by_zone_version: expected result in DuckDB SQL over the trip views.
SELECT u.pickup_location_id, s.borough, s.zone, count(*) AS trips
FROM unified u LEFT JOIN dim_location_scd2 s
  ON u.pickup_location_id = s.location_id AND s.__START_AT <= u.pickup_datetime
 AND (s.__END_AT IS NULL OR u.pickup_datetime < s.__END_AT)
GROUP BY ALL
