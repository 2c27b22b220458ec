-- zone_history_gaps: expected result in DuckDB SQL over the trip views.
WITH snaps AS (
  SELECT file_name, file_time, row_number() OVER (ORDER BY file_time, file_name) AS place
  FROM (SELECT DISTINCT file_name, ingestion_timestamp AS file_time FROM zone_feed)),
listed AS (
  SELECT DISTINCT s.place, s.file_time, z.location_id
  FROM zone_feed z JOIN snaps s ON s.file_name = z.file_name AND s.file_time = z.ingestion_timestamp),
full_snaps AS (
  SELECT s.* FROM snaps s
  WHERE (SELECT count(*) FROM listed l WHERE l.place = s.place)
     >= 0.5 * (SELECT count(DISTINCT location_id) FROM listed l WHERE l.place <= s.place))
SELECT s.file_name, s.file_time, z.location_id, z.borough, z.zone,
       max(l.file_time) FILTER (WHERE l.place < s.place) AS last_listed,
       min(l.file_time) FILTER (WHERE l.place > s.place) AS next_listed
FROM full_snaps s, dim_location_scd1 z JOIN listed l ON l.location_id = z.location_id
GROUP BY ALL
HAVING count(*) FILTER (WHERE l.place = s.place) = 0 AND count(*) FILTER (WHERE l.place < s.place) > 0
