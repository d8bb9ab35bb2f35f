WITH declared AS (
    SELECT DISTINCT ON (file_id) file_id,
           TRY_CAST(regexp_extract(jsonld.offers.lowPrice, '^[0-9]+$') AS BIGINT) AS declared_low,
           TRY_CAST(regexp_extract(jsonld.offers.highPrice, '^[0-9]+$') AS BIGINT) AS declared_high
    FROM page_records
    WHERE jsonld."@type" = 'Product' AND jsonld.offers IS NOT NULL
    ORDER BY record_id)
SELECT file_id, declared_low, declared_high,
       (count(DISTINCT record_id) FILTER (price IS NOT NULL))::INTEGER AS priced,
       min(price) AS found_low, max(price) AS found_high,
       coalesce(declared_low = found_low AND declared_high = found_high, false) AS agrees
FROM declared LEFT JOIN sightings USING (file_id)
GROUP BY file_id, declared_low, declared_high
