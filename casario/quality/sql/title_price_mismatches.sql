SELECT DISTINCT record_id, price,
       TRY_CAST(replace(regexp_extract(name, '[Rr]\$ *([0-9][0-9.]*)', 1), '.', '') AS BIGINT)
           AS title_price,
       price - title_price AS difference
FROM sightings
WHERE price <> title_price
