SELECT region, left(postalCode, 5) AS sector, count(*) AS listings,
       avg(price_per_sqm) AS mean_price_per_sqm,
       rank() OVER (PARTITION BY region ORDER BY round(mean_price_per_sqm, 2) DESC)::INTEGER AS rank
FROM measured_listings
WHERE regexp_full_match(postalCode, '[0-9]{5}-?[0-9]{3}') AND sector <> '00000'
GROUP BY region, sector
