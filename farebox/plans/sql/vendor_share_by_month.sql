-- vendor_share_by_month: expected result in DuckDB SQL over the trip views.
SELECT d.year, d.month, f.vendor_id, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY d.year, d.month) AS share
FROM fact f JOIN dim_datetime d USING (date_key) WHERE f.vendor_id IS NOT NULL GROUP BY d.year, d.month, f.vendor_id
