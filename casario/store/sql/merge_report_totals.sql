SELECT region, count(*) AS listings, count(*) FILTER (origin = 'landing') AS added,
       avg(price_per_sqm) AS mean_price_per_sqm
FROM flats
WHERE origin <> 'pages' AND reason IS NULL
GROUP BY region
