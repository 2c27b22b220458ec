-- late_dated_trips: expected result in DuckDB SQL over the trip views.
SELECT CAST(year(pickup_datetime) AS INT) AS year, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM unified
WHERE pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY ALL
