SELECT region, nullif(lower(trim(advertiser_url, ' ')), '') AS advertiser, count(*) AS listings,
       listings / sum(listings) OVER (PARTITION BY region) AS share,
       rank() OVER (PARTITION BY region ORDER BY listings DESC)::INTEGER AS rank
FROM numbered_listings
GROUP BY region, advertiser
