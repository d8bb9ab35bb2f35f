SELECT region, format('{:,.2f}', avg(price_per_sqm)) AS mean_price_per_sqm,
       rank() OVER (ORDER BY mean_price_per_sqm DESC NULLS LAST)::INTEGER AS rank
FROM clean
GROUP BY region
