SELECT listing_id, region, price_per_sqm, q1, q3,
       CASE WHEN price_per_sqm < q1 THEN 'low' ELSE 'high' END AS side
FROM (
    SELECT listing_id, region, price_per_sqm,
           quantile_cont(price_per_sqm, 0.25) OVER (PARTITION BY region) AS q1,
           quantile_cont(price_per_sqm, 0.75) OVER (PARTITION BY region) AS q3
    FROM measured_listings)
WHERE price_per_sqm NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
