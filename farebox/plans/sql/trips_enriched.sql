-- trips_enriched: expected result in DuckDB SQL over the trip views.
SELECT f.*, v.vendor_name, r.rate_description, d.year, d.month, d.weekday,
       p.borough AS pickup_borough, p.zone AS pickup_zone, o.borough AS dropoff_borough, o.zone AS dropoff_zone
FROM fact f
LEFT JOIN dim_vendor v USING (vendor_id)
LEFT JOIN dim_ratecode r USING (ratecode_id)
LEFT JOIN dim_datetime d USING (date_key)
LEFT JOIN dim_location_scd1 p ON f.pickup_location_id = p.location_id
LEFT JOIN dim_location_scd1 o ON f.dropoff_location_id = o.location_id
