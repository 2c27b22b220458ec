-- monthly_revenue_change: expected result in DuckDB SQL over the trip views.
SELECT year, month, revenue, prev_revenue, revenue - prev_revenue AS change,
       CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS pct_change
FROM (SELECT year, month, revenue, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue
      FROM (SELECT d.year, d.month,
                   CAST(coalesce(sum(CAST(round(fare_amount * 100) AS BIGINT)), 0) / 100.0 AS DOUBLE) AS revenue
            FROM fact f JOIN dim_datetime d USING (date_key) GROUP BY ALL))
ORDER BY year, month
