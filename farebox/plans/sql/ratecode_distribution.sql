-- ratecode_distribution: expected result in DuckDB SQL over the trip views.
SELECT f.ratecode_id, r.rate_description, count(*) AS trips
FROM fact f LEFT JOIN dim_ratecode r USING (ratecode_id) GROUP BY f.ratecode_id, r.rate_description
