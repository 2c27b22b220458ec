-- tip_rate_by_payment_type: expected result in DuckDB SQL over the trip views.
SELECT year, month, feed, payment_type, count(*) AS trips,
       CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS tips,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS fares,
       CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DOUBLE) / nullif(sum(CAST(round(fare_amount * 100) AS BIGINT)), 0) AS tip_rate
FROM (
  SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
         'yellow' AS feed, CAST(payment_type AS INT) AS payment_type, fare_amount, tip_amount
  FROM yellow_tripdata
  UNION ALL
  SELECT CAST(year(lpep_pickup_datetime) AS INT), CAST(month(lpep_pickup_datetime) AS INT),
         'green', CAST(payment_type AS INT), fare_amount, tip_amount
  FROM green_tripdata)
GROUP BY year, month, feed, payment_type
