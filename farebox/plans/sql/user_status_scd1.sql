-- user_status_scd1: expected result in DuckDB SQL over the trip views.
WITH feed AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts, event_id, event_type, value,
         CASE WHEN event_type <> 'error' THEN event_type END AS status,
         CAST(floor(value / 100) AS INT) AS tier
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id,
       last_value(status IGNORE NULLS) OVER w AS status,
       last_value(tier IGNORE NULLS) OVER w AS tier,
       max(ts) OVER (PARTITION BY user_id) AS last_ts
FROM feed
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
