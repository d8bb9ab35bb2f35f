SELECT region, count(*) AS listings, count(price_per_sqm) AS measured,
       avg(price_per_sqm) AS mean_price_per_sqm,
       rank() OVER (ORDER BY round(mean_price_per_sqm, 2) DESC NULLS LAST)::INTEGER AS rank
FROM clean
GROUP BY region
