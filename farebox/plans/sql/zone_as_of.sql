-- zone_as_of: expected result in DuckDB SQL over the trip views.
SELECT location_id, borough, zone, service_zone, __START_AT FROM dim_location_scd2
WHERE __START_AT <= TIMESTAMP '2024-08-15 00:00:00'
  AND (__END_AT IS NULL OR TIMESTAMP '2024-08-15 00:00:00' < __END_AT)
