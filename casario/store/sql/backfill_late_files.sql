SELECT region, crawl_date, count(*) AS listings,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_listings,
       sum(price)::BIGINT AS price_sum, late_listings > 0 AS touched
FROM clean
GROUP BY region, crawl_date
