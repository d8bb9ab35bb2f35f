WITH ranking AS (
    SELECT region, avg(price_per_sqm) AS mean_price_per_sqm,
           rank() OVER (ORDER BY round(mean_price_per_sqm, 2) DESC)::INTEGER AS rank
    FROM measured_listings
    GROUP BY region)
SELECT price_bin, l.region, count(*) AS listings, mean_price_per_sqm, rank
FROM measured_listings l JOIN ranking r ON l.region IS NOT DISTINCT FROM r.region
GROUP BY ALL
