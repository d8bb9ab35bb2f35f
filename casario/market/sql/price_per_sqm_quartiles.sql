SELECT region, count(*) AS listings, min(price_per_sqm) AS lowest,
       quantile_cont(price_per_sqm, 0.25) AS q1, median(price_per_sqm) AS median,
       quantile_cont(price_per_sqm, 0.75) AS q3, max(price_per_sqm) AS highest
FROM clean
WHERE price_per_sqm IS NOT NULL
GROUP BY region
