SELECT CASE grouping(state_code, city, search_id)
           WHEN 0 THEN 'search' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state_code, city, search_id, count(*) AS listings, avg(price_per_sqm) AS mean_price_per_sqm
FROM measured_listings LEFT JOIN crawl_searches USING (search_id)
GROUP BY ROLLUP (state_code, city, search_id)
HAVING count(*) > 0
