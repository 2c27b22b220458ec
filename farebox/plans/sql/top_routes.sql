-- top_routes: expected result in DuckDB SQL over the trip views.
SELECT pickup_zone, dropoff_zone, count(*) AS trips FROM trips_with_zone_names
GROUP BY pickup_zone, dropoff_zone
ORDER BY trips DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 10
