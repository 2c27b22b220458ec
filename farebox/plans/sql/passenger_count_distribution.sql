-- passenger_count_distribution: expected result in DuckDB SQL over the trip views.
SELECT passenger_count, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM fact WHERE vendor_id IS NOT NULL GROUP BY passenger_count
