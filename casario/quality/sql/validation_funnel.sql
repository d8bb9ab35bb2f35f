WITH all_records AS (
    SELECT search_id, crawl_date, count(*) AS records, count(*) FILTER (jsonld IS NULL) AS undecoded
    FROM page_records
    GROUP BY search_id, crawl_date)
SELECT search_id, crawl_date, records, undecoded, count(record_id) AS listings,
       count(*) FILTER (reason = 'no_price') AS no_price,
       count(*) FILTER (reason <> 'no_price') AS no_size,
       count(record_id) FILTER (reason IS NULL) AS clean,
       count(record_id) FILTER (reason IS NULL AND price IS NULL) AS bad_price,
       count(record_id) FILTER (reason IS NULL AND coalesce(size, 0) = 0) AS bad_size
FROM all_records LEFT JOIN sightings USING (search_id, crawl_date)
GROUP BY search_id, crawl_date, records, undecoded
