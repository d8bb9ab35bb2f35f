SELECT search_id, c.region, count(*) FILTER (price < min_price) AS below,
       count(*) FILTER (price BETWEEN coalesce(min_price, price) AND coalesce(max_price, price))
           AS inside,
       count(*) - below - inside AS above
FROM sightings LEFT JOIN crawl_searches c USING (search_id)
WHERE price IS NOT NULL
GROUP BY search_id, c.region
