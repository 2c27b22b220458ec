-- weekend_vs_weekday: expected result in DuckDB SQL over the trip views.
SELECT d.weekday IN ('Sat', 'Sun') AS is_weekend, count(*) AS trips,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 / count(fare_amount) AS DOUBLE) AS avg_fare,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 / count(trip_distance) AS DOUBLE) AS avg_distance
FROM fact f JOIN dim_datetime d USING (date_key) GROUP BY ALL
