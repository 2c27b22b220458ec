-- top_dropoff_zones: expected result in DuckDB SQL over the trip views.
SELECT f.dropoff_location_id, z.zone AS dropoff_zone, count(*) AS trips FROM fact f
LEFT JOIN dim_location_scd1 z ON f.dropoff_location_id = z.location_id
GROUP BY ALL ORDER BY trips DESC, f.dropoff_location_id ASC NULLS LAST LIMIT 10
