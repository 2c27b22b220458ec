-- fare_per_mile_by_ratecode: expected result in DuckDB SQL over the trip views.
SELECT ratecode_id, count(*) AS trips,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DOUBLE) / sum(CAST(round(trip_distance * 100) AS BIGINT)) AS fare_per_mile
FROM fact WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY ratecode_id
