WITH RECURSIVE steps AS (
    SELECT (step // 3 - 1)::INTEGER AS step_y, (step % 3 - 1)::INTEGER AS step_x FROM range(9) t(step)),
maps AS (
    SELECT 0 AS ring, cell_y, cell_x, 0 AS filled_in, avg(price_per_sqm) AS price_per_sqm
    FROM measured_listings
    WHERE cell_y IS NOT NULL
    GROUP BY cell_y, cell_x
    UNION ALL
    SELECT ring + 1, cell_y + step_y, cell_x + step_x,
           coalesce(max(filled_in) FILTER (step_y = 0 AND step_x = 0), ring + 1),
           coalesce(max(price_per_sqm) FILTER (step_y = 0 AND step_x = 0), avg(price_per_sqm))
    FROM maps, steps
    WHERE ring < 3
    GROUP BY ring, cell_y + step_y, cell_x + step_x)
SELECT * EXCLUDE (ring) FROM maps WHERE ring = 3
