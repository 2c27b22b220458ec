-- apply_user_changes: expected result in DuckDB SQL over the trip views.
WITH feed AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts, event_id, event_type, value,
         CASE WHEN event_type <> 'error' THEN event_type END AS status,
         CAST(floor(value / 100) AS INT) AS tier
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
filled AS (
  SELECT user_id, ts,
         last_value(status IGNORE NULLS) OVER w AS status, last_value(tier IGNORE NULLS) OVER w AS tier,
         lead(ts) OVER w0 AS next_ts
  FROM feed
  WINDOW w0 AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value NULLS FIRST),
         w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM filled WHERE next_ts IS NULL OR next_ts <> ts),
starts AS (
  SELECT * FROM (SELECT *, lag(ts) OVER v AS pt, lag(status) OVER v AS pst, lag(tier) OVER v AS pti
                 FROM kept WINDOW v AS (PARTITION BY user_id ORDER BY ts))
  WHERE pt IS NULL OR status IS DISTINCT FROM pst OR tier IS DISTINCT FROM pti)
SELECT user_id, status, tier, ts AS __START_AT, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS __END_AT
FROM starts
