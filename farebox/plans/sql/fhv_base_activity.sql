-- fhv_base_activity: expected result in DuckDB SQL over the trip views.
SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base,
       CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
       count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared,
       CAST(count(*) FILTER (WHERE SR_Flag = 1) AS DOUBLE) / count(*) AS share
FROM fhv_tripdata GROUP BY ALL
