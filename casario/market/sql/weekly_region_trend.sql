WITH weeks AS (
    SELECT region, crawl_date, count(*) AS listings, avg(price_per_sqm) AS mean_price_per_sqm,
           rank() OVER (PARTITION BY crawl_date ORDER BY round(mean_price_per_sqm, 2) DESC)::INTEGER
               AS rank
    FROM (
        SELECT DISTINCT ON (region, crawl_date, listing_id) region, crawl_date, price_per_sqm
        FROM measured
        ORDER BY fetched_at DESC, record_id DESC)
    GROUP BY region, crawl_date)
SELECT *, mean_price_per_sqm / lag(mean_price_per_sqm) OVER in_order AS growth,
       lag(rank) OVER in_order AS previous_rank
FROM weeks
WINDOW in_order AS (PARTITION BY region ORDER BY crawl_date)
