-- running_daily_revenue: expected result in DuckDB SQL over the trip views.
SELECT pickup_date, trips, revenue,
       sum(trips) OVER w AS cum_trips, CAST(sum(cents) OVER w / 100.0 AS DOUBLE) AS cum_revenue
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
             coalesce(sum(CAST(round(fare_amount * 100) AS BIGINT)), 0) AS cents,
             CAST(coalesce(sum(CAST(round(fare_amount * 100) AS BIGINT)), 0) / 100.0 AS DOUBLE) AS revenue
      FROM unified WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY year(pickup_date) ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
