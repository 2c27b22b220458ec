-- trips_by_month: expected result in DuckDB SQL over the trip views.
SELECT d.year, d.month, count(*) AS trips FROM fact f JOIN dim_datetime d USING (date_key)
GROUP BY d.year, d.month ORDER BY d.year, d.month
