WITH ranking AS (
    SELECT region, format('{:,.2f}', avg(price_per_sqm)) AS mean_price_per_sqm,
           rank() OVER (ORDER BY mean_price_per_sqm DESC NULLS LAST)::INTEGER AS rank
    FROM landed_clean
    GROUP BY region)
SELECT price_bin, l.region, count(*) AS count, mean_price_per_sqm, rank
FROM landed_clean l JOIN ranking r ON l.region IS NOT DISTINCT FROM r.region
GROUP BY ALL
