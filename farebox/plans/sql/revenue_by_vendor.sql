-- revenue_by_vendor: expected result in DuckDB SQL over the trip views.
SELECT f.vendor_id, v.vendor_name, count(*) AS trips, CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue
FROM fact f LEFT JOIN dim_vendor v USING (vendor_id) GROUP BY f.vendor_id, v.vendor_name
