WITH earlier AS (
    SELECT c.search_id, c.crawl_date, listing_id, price AS old_price
    FROM crawls c JOIN crawl_prices p ON p.search_id = c.search_id AND p.crawl_date = previous_crawl),
later AS (
    SELECT search_id, crawl_date, listing_id, price AS new_price
    FROM crawls JOIN crawl_prices USING (search_id, crawl_date)
    WHERE previous_crawl IS NOT NULL)
SELECT search_id, crawl_date, listing_id,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
            ELSE 'repriced' END AS change,
       old_price, new_price
FROM earlier FULL JOIN later USING (search_id, crawl_date, listing_id)
WHERE old_price IS DISTINCT FROM new_price
