-- cross_borough_share: expected result in DuckDB SQL over the trip views.
SELECT pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE dropoff_borough <> pickup_borough) AS cross_trips,
       CAST(count(*) FILTER (WHERE dropoff_borough <> pickup_borough) AS DOUBLE) / count(*) AS share
FROM trips_with_zone_names WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY pickup_borough
