SELECT region, count(*) AS listings, format('{:,.2f}', avg(price_per_sqm)) AS mean_price_per_sqm,
       rank() OVER (ORDER BY mean_price_per_sqm DESC NULLS LAST)::INTEGER AS rank
FROM flats
WHERE origin = 'pages' AND reason IS NULL
GROUP BY region
