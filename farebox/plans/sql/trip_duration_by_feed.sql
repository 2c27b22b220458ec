-- trip_duration_by_feed: expected result in DuckDB SQL over the trip views.
SELECT trip_type, count(*) AS trips,
       sum(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / count(*) / 60000000.0 AS avg_minutes,
       min(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS min_minutes,
       max(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS max_minutes
FROM clean GROUP BY trip_type
