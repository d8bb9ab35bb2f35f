SELECT CASE WHEN crawl_date = (SELECT min(crawl_date) FROM landing_files) THEN 1 ELSE 2 END AS run,
       region, count(*) AS listings, sum(price)::BIGINT AS price_sum
FROM landed_clean
GROUP BY run, region
