-- zone_changes_per_file: expected result in DuckDB SQL over the trip views.
SELECT l.file_name, l.file_time,
       count(*) FILTER (WHERE o.first_start = o.start) AS inserted,
       count(*) FILTER (WHERE o.first_start < o.start) AS changed,
       count(*) FILTER (WHERE o.start IS NULL) AS unchanged
FROM (SELECT DISTINCT file_name, ingestion_timestamp AS file_time, location_id FROM zone_feed) l
LEFT JOIN (
  SELECT s.location_id, s.__START_AT AS start, f.first_start, m.file_name
  FROM dim_location_scd2 s
  JOIN (SELECT location_id, min(__START_AT) AS first_start FROM dim_location_scd2 GROUP BY 1) f USING (location_id)
  JOIN (SELECT location_id, ingestion_timestamp, max(file_name) AS file_name FROM zone_feed GROUP BY 1, 2) m
    ON m.location_id = s.location_id AND m.ingestion_timestamp = s.__START_AT
) o ON o.file_name = l.file_name AND o.start = l.file_time AND o.location_id = l.location_id
GROUP BY l.file_name, l.file_time
