WITH lifetimes AS (
    SELECT listing_id, min(crawl_date) AS first_crawl, max(crawl_date) AS last_crawl,
           (last_crawl - first_crawl)::INTEGER AS days_listed,
           count(DISTINCT crawl_date)::INTEGER AS crawls_seen,
           first(price ORDER BY fetched_at, record_id) AS first_price,
           last(price ORDER BY fetched_at, record_id) AS last_price,
           (count(*) FILTER (price < earlier))::INTEGER AS price_cuts,
           last(search_id ORDER BY fetched_at, record_id) AS last_search
    FROM (
        SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY fetched_at, record_id) AS earlier
        FROM priced)
    GROUP BY listing_id)
SELECT * EXCLUDE (last_search),
       EXISTS (FROM crawls WHERE search_id = last_search AND crawl_date > last_crawl) AS is_gone
FROM lifetimes
