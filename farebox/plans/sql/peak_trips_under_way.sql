-- peak_trips_under_way: expected result in DuckDB SQL over the trip views. Every trip is cut into
-- one piece per day that it touches.
WITH pieces AS (
  SELECT CAST(day AS DATE) AS day, greatest(pickup_datetime, day) AS begins,
         least(dropoff_datetime, day + INTERVAL 1 DAY) AS ends
  FROM (SELECT pickup_datetime, dropoff_datetime,
               unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM unified WHERE dropoff_datetime > pickup_datetime)
),
counted AS (
  SELECT day, moment, sum(sum(change)) OVER (PARTITION BY day ORDER BY moment) AS under_way
  FROM (SELECT day, begins AS moment, 1 AS change FROM pieces UNION ALL SELECT day, ends, -1 FROM pieces)
  GROUP BY day, moment
),
busiest AS (
  SELECT day, CAST(under_way AS BIGINT) AS peak, moment AS peak_at
  FROM counted QUALIFY row_number() OVER (PARTITION BY day ORDER BY under_way DESC, moment) = 1
)
SELECT day, peak, peak_at, trip_hours
FROM busiest JOIN (SELECT day, sum(epoch_us(ends) - epoch_us(begins)) / 3600000000.0 AS trip_hours FROM pieces GROUP BY day) USING (day)
