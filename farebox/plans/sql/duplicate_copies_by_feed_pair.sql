-- duplicate_copies_by_feed_pair: expected result in DuckDB SQL over the trip views.
WITH feeds AS (SELECT unnest(['yellow', 'green', 'fhv']) AS feed),
per_key AS (
  SELECT min(trip_type) AS kept, count(*) FILTER (WHERE trip_type = 'yellow') AS yellow,
         count(*) FILTER (WHERE trip_type = 'green') AS green, count(*) FILTER (WHERE trip_type = 'fhv') AS fhv
  FROM clean GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id),
per_feed AS (
  SELECT k.kept, k.yellow, k.green, k.fhv, f.feed AS lost,
         CASE f.feed WHEN 'yellow' THEN yellow WHEN 'green' THEN green ELSE fhv END AS n
  FROM per_key k, feeds f)
SELECT a.feed AS kept_feed, p.lost AS discarded_feed,
       CAST(coalesce(sum(n - CASE WHEN p.lost = a.feed THEN 1 ELSE 0 END) FILTER (WHERE kept = a.feed), 0) AS BIGINT) AS copies,
       count(*) FILTER (WHERE CASE WHEN a.feed = p.lost THEN n >= 2
         ELSE n > 0 AND CASE a.feed WHEN 'yellow' THEN yellow WHEN 'green' THEN green ELSE fhv END > 0 END) AS shared_keys
FROM feeds a, per_feed p GROUP BY a.feed, p.lost
