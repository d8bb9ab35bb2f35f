WITH claims AS (
    SELECT search_id, crawl_date, count(DISTINCT file_id) AS files,
           max(TRY_CAST(regexp_extract(replace(jsonld.offers.offerCount, '.', ''), '^[0-9]+$') AS BIGINT))
               FILTER (jsonld."@type" = 'Product') AS claimed
    FROM page_records
    GROUP BY search_id, crawl_date)
SELECT search_id, crawl_date, files, count(DISTINCT listing_id) AS listings, claimed,
       listings / nullif(claimed, 0) AS coverage
FROM claims LEFT JOIN numbered USING (search_id, crawl_date)
GROUP BY search_id, crawl_date, files, claimed
