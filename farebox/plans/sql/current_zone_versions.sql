-- current_zone_versions: expected result in DuckDB SQL over the trip views.
SELECT location_id, borough, zone, service_zone, __START_AT FROM dim_location_scd2 WHERE __END_AT IS NULL
