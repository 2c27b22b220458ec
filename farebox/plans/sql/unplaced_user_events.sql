-- unplaced_user_events: expected result in DuckDB SQL over the trip views.
SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts, event_type, value,
       concat_ws(', ', CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN ts IS NULL THEN 'ts' END) AS missing
FROM events WHERE user_id IS NULL OR ts IS NULL
