-- zone_version_counts: expected result in DuckDB SQL over the trip views.
SELECT location_id, count(*) AS versions, min(__START_AT) AS first_seen,
       max(__START_AT) AS last_change, max(CASE WHEN __END_AT IS NULL THEN zone END) AS current_zone
FROM dim_location_scd2 GROUP BY location_id
