-- airport_trip_share: expected result in DuckDB SQL over the trip views.
SELECT CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
       count(*) AS metered, count(*) FILTER (WHERE ratecode_id IN (2, 3)) AS airport,
       CAST(count(*) FILTER (WHERE ratecode_id IN (2, 3)) AS DOUBLE) / count(*) AS share
FROM unified WHERE trip_type IN ('yellow', 'green') GROUP BY ALL
