-- The pipeline over one load of the landed tables, in DuckDB, as common table expressions
-- shared by the expected-result queries. Casts to int truncate toward zero, as in Spark.
WITH
yellow_clean AS (
  SELECT VendorID AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         CAST(PULocationID AS INT) AS pickup_location_id,
         CAST(DOLocationID AS INT) AS dropoff_location_id,
         CAST(trunc(passenger_count) AS INT) AS passenger_count,
         trip_distance, fare_amount, total_amount,
         CAST(RatecodeID AS INT) AS ratecode_id,
         'yellow' AS trip_type
  FROM yellow_tripdata
  WHERE fare_amount >= 0 AND trip_distance >= 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime
),
green_clean AS (
  SELECT VendorID AS vendor_id,
         CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         CAST(PULocationID AS INT) AS pickup_location_id,
         CAST(DOLocationID AS INT) AS dropoff_location_id,
         CAST(trunc(passenger_count) AS INT) AS passenger_count,
         trip_distance, fare_amount, total_amount,
         CAST(RatecodeID AS INT) AS ratecode_id,
         'green' AS trip_type
  FROM green_tripdata
  WHERE fare_amount >= 0 AND trip_distance >= 0 AND lpep_dropoff_datetime >= lpep_pickup_datetime
),
fhv_clean AS (
  SELECT CAST(NULL AS INT) AS vendor_id,
         CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(dropOff_datetime AS TIMESTAMP) AS dropoff_datetime,
         CAST(trunc(PUlocationID) AS INT) AS pickup_location_id,
         CAST(trunc(DOlocationID) AS INT) AS dropoff_location_id,
         CAST(NULL AS INT) AS passenger_count,
         CAST(NULL AS DOUBLE) AS trip_distance,
         CAST(NULL AS DOUBLE) AS fare_amount,
         CAST(NULL AS DOUBLE) AS total_amount,
         CAST(NULL AS INT) AS ratecode_id,
         'fhv' AS trip_type
  FROM fhv_tripdata
  WHERE dropOff_datetime > pickup_datetime
),
clean AS (
  SELECT * FROM yellow_clean UNION ALL SELECT * FROM green_clean UNION ALL SELECT * FROM fhv_clean
),
unified AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id
      ORDER BY trip_type, dropoff_location_id NULLS FIRST, passenger_count NULLS FIRST,
               trip_distance NULLS FIRST, fare_amount NULLS FIRST, total_amount NULLS FIRST,
               ratecode_id NULLS FIRST) AS rn
    FROM clean)
  WHERE rn = 1
),
fact AS (
  SELECT vendor_id,
         CAST(year(pickup_datetime) * 10000 + month(pickup_datetime) * 100 + day(pickup_datetime) AS INT) AS date_key,
         pickup_location_id, dropoff_location_id, ratecode_id,
         fare_amount, trip_distance, total_amount, passenger_count
  FROM unified
),
dim_vendor AS (
  SELECT vendor_id,
         CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                        WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor_name
  FROM (SELECT DISTINCT vendor_id FROM unified WHERE vendor_id IS NOT NULL)
),
dim_ratecode AS (
  SELECT ratecode_id,
         CASE ratecode_id WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK Airport' WHEN 3 THEN 'Newark Airport'
                          WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
                          ELSE 'Unknown' END AS rate_description
  FROM (SELECT DISTINCT ratecode_id FROM unified WHERE ratecode_id IS NOT NULL)
),
dim_datetime AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key,
         CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, CAST(year(d) AS INT) AS year,
         strftime(d, '%a') AS weekday
  FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d FROM unified WHERE pickup_datetime IS NOT NULL)
),
zone_lines AS (
  SELECT LocationID, Borough, Zone, service_zone, file_name, CAST(file_time AS TIMESTAMP) AS ingestion_timestamp
  FROM taxi_zone_lookup
),
zone_feed AS (
  SELECT TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INT) AS location_id,
         Borough AS borough, Zone AS zone, service_zone, file_name, ingestion_timestamp
  FROM zone_lines
  WHERE regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INT) IS NOT NULL
),
zone_filled AS (
  SELECT location_id, ingestion_timestamp,
         last_value(borough IGNORE NULLS) OVER w AS borough,
         last_value(zone IGNORE NULLS) OVER w AS zone,
         last_value(service_zone IGNORE NULLS) OVER w AS service_zone,
         lead(ingestion_timestamp) OVER w0 AS next_ts
  FROM zone_feed
  WINDOW w0 AS (PARTITION BY location_id ORDER BY ingestion_timestamp, file_name,
                borough NULLS FIRST, zone NULLS FIRST, service_zone NULLS FIRST),
         w AS (PARTITION BY location_id ORDER BY ingestion_timestamp, file_name,
               borough NULLS FIRST, zone NULLS FIRST, service_zone NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
zone_last_of_time AS (
  SELECT * FROM zone_filled WHERE next_ts IS NULL OR next_ts <> ingestion_timestamp
),
zone_starts AS (
  SELECT * FROM (
    SELECT *, lag(ingestion_timestamp) OVER v AS prev_ts,
           lag(borough) OVER v AS pb, lag(zone) OVER v AS pz, lag(service_zone) OVER v AS ps
    FROM zone_last_of_time
    WINDOW v AS (PARTITION BY location_id ORDER BY ingestion_timestamp))
  WHERE prev_ts IS NULL OR borough IS DISTINCT FROM pb OR zone IS DISTINCT FROM pz OR service_zone IS DISTINCT FROM ps
),
dim_location_scd2 AS (
  SELECT location_id, borough, zone, service_zone, ingestion_timestamp AS __START_AT,
         lead(ingestion_timestamp) OVER (PARTITION BY location_id ORDER BY ingestion_timestamp) AS __END_AT
  FROM zone_starts
),
dim_location_scd1 AS (
  SELECT location_id, borough, zone, service_zone FROM dim_location_scd2 WHERE __END_AT IS NULL
),
trips_with_zone_names AS (
  SELECT f.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
         d.borough AS dropoff_borough, d.zone AS dropoff_zone
  FROM fact f
  LEFT JOIN dim_location_scd1 p ON f.pickup_location_id = p.location_id
  LEFT JOIN dim_location_scd1 d ON f.dropoff_location_id = d.location_id
)
