-- dim_location_scd1: expected result in DuckDB SQL over the trip views.
SELECT location_id,
       last_value(borough IGNORE NULLS) OVER w AS borough,
       last_value(zone IGNORE NULLS) OVER w AS zone,
       last_value(service_zone IGNORE NULLS) OVER w AS service_zone
FROM zone_feed
WINDOW w AS (PARTITION BY location_id ORDER BY ingestion_timestamp, file_name,
             borough NULLS FIRST, zone NULLS FIRST, service_zone NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ingestion_timestamp DESC, file_name DESC,
        borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST) = 1
