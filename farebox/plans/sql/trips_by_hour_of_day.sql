-- trips_by_hour_of_day: expected result in DuckDB SQL over the trip views.
SELECT CAST(hour(pickup_datetime) AS INT) AS hour, dayofweek(pickup_datetime) IN (0, 6) AS is_weekend,
       count(*) AS trips
FROM unified WHERE pickup_datetime IS NOT NULL GROUP BY ALL
