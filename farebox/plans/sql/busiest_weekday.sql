-- busiest_weekday: expected result in DuckDB SQL over the trip views.
SELECT d.weekday, count(*) AS trips FROM fact f JOIN dim_datetime d USING (date_key)
GROUP BY d.weekday ORDER BY trips DESC, d.weekday
