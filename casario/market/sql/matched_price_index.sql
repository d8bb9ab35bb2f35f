SELECT *, 100 * product(link) OVER (PARTITION BY search_id ORDER BY crawl_date) AS price_index
FROM (
    SELECT c.search_id, c.crawl_date, count(earlier.price) AS matched,
           coalesce(geomean(later.price / earlier.price), 1) AS link
    FROM crawls c
    LEFT JOIN crawl_prices later ON later.search_id = c.search_id AND later.crawl_date = c.crawl_date
    LEFT JOIN crawl_prices earlier ON earlier.search_id = c.search_id
          AND earlier.crawl_date = c.previous_crawl AND earlier.listing_id = later.listing_id
    GROUP BY c.search_id, c.crawl_date)
