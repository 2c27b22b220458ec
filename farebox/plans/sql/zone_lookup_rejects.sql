-- zone_lookup_rejects: expected result in DuckDB SQL over the trip views.
SELECT LocationID, Borough, Zone, service_zone, file_name, 'bad_id' AS reason
FROM zone_lines
WHERE NOT coalesce(regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+'), false)
   OR TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INT) IS NULL
UNION ALL
SELECT l.LocationID, l.Borough, l.Zone, l.service_zone, l.file_name, 'conflict'
FROM (SELECT *, TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INT) AS id FROM zone_lines
      WHERE regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')) l
WHERE l.id IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT *, TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS INT) AS id FROM zone_lines) o
  WHERE o.file_name = l.file_name AND o.ingestion_timestamp = l.ingestion_timestamp AND o.id = l.id
    AND (o.Borough IS DISTINCT FROM l.Borough OR o.Zone IS DISTINCT FROM l.Zone
         OR o.service_zone IS DISTINCT FROM l.service_zone))
