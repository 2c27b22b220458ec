-- charge_breakdown_by_month: expected result in DuckDB SQL over the landed tables.
SELECT feed, CAST(year(pickup) AS INT) AS year, CAST(month(pickup) AS INT) AS month, count(*) AS trips,
       round(CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE), 2) AS fare_amount,
       round(CAST(sum(CAST(extra AS DECIMAL(18, 4))) AS DOUBLE), 2) AS extra,
       round(CAST(sum(CAST(mta_tax AS DECIMAL(18, 4))) AS DOUBLE), 2) AS mta_tax,
       round(CAST(sum(CAST(tip_amount AS DECIMAL(18, 4))) AS DOUBLE), 2) AS tip_amount,
       round(CAST(sum(CAST(tolls_amount AS DECIMAL(18, 4))) AS DOUBLE), 2) AS tolls_amount,
       round(CAST(sum(CAST(improvement_surcharge AS DECIMAL(18, 4))) AS DOUBLE), 2) AS improvement_surcharge,
       round(CAST(sum(CAST(congestion_surcharge AS DECIMAL(18, 4))) AS DOUBLE), 2) AS congestion_surcharge,
       round(CAST(sum(CAST(airport_fee AS DECIMAL(18, 4))) AS DOUBLE), 2) AS airport_fee,
       round(CAST(sum(CAST(cbd_congestion_fee AS DECIMAL(18, 4))) AS DOUBLE), 2) AS cbd_congestion_fee,
       round(CAST(sum(CAST(ehail_fee AS DECIMAL(18, 4))) AS DOUBLE), 2) AS ehail_fee,
       round(CAST(sum(CAST(total_amount AS DECIMAL(18, 4))) AS DOUBLE), 2) AS total_amount,
       round(CAST(sum(CAST(coalesce(total_amount, 0) - explained AS DECIMAL(18, 4))) AS DOUBLE), 2) AS unexplained,
       count(*) FILTER (abs(coalesce(total_amount, 0) - explained) > 0.005) AS unexplained_trips
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(cbd_congestion_fee, 0) + coalesce(ehail_fee, 0) AS explained FROM (
  SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee, CAST(NULL AS DOUBLE) AS ehail_fee, total_amount
  FROM (SELECT DISTINCT * FROM yellow_tripdata)
  UNION ALL
  SELECT 'green' AS feed, lpep_pickup_datetime AS pickup, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, cbd_congestion_fee, ehail_fee, total_amount
  FROM (SELECT DISTINCT * FROM green_tripdata)))
GROUP BY feed, year(pickup), month(pickup)
