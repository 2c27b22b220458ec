-- unmatched_codes: expected result in DuckDB SQL over the trip views.
SELECT 'vendor' AS kind, f.vendor_id AS code, count(*) AS trips
FROM fact f JOIN dim_vendor v USING (vendor_id) WHERE v.vendor_name = 'Unknown' GROUP BY ALL
UNION ALL
SELECT 'ratecode', f.ratecode_id, count(*) FROM fact f JOIN dim_ratecode r USING (ratecode_id)
WHERE r.rate_description = 'Unknown' GROUP BY ALL
