WITH RECURSIVE clipping AS (
    SELECT region, count(*) AS listings, 0 AS rounds, list(price_per_sqm) AS kept
    FROM measured_listings
    GROUP BY region
    UNION ALL
    SELECT region, listings, rounds + 1, [value FOR value IN kept IF abs(value - mean) <= reach] AS rest
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM clipping)
    WHERE list_unique(kept) > 1 AND len(rest) < len(kept))
SELECT DISTINCT ON (region) region, listings, len(kept) AS kept, rounds,
       list_avg(kept) AS mean_price_per_sqm
FROM clipping
ORDER BY rounds DESC
