-- top_pickup_boroughs: expected result in DuckDB SQL over the trip views.
SELECT z.borough, count(*) AS trips FROM fact f
LEFT JOIN dim_location_scd1 z ON f.pickup_location_id = z.location_id
GROUP BY z.borough ORDER BY trips DESC, z.borough ASC NULLS LAST LIMIT 10
