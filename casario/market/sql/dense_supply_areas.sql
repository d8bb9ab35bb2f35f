WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, count(*) AS listings
    FROM numbered_listings
    WHERE cell_y IS NOT NULL
    GROUP BY cell_y, cell_x
    QUALIFY listings >= avg(listings) OVER ()),
reached AS (
    SELECT cell_y, cell_x, listings, cell_y AS y, cell_x AS x, listings AS held FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, r.listings, d.cell_y, d.cell_x, d.listings
    FROM reached r JOIN dense d ON abs(d.cell_y - y) <= 1 AND abs(d.cell_x - x) <= 1)
SELECT cell_y, cell_x, listings, min(y) AS area_y, first(x ORDER BY y, x) AS area_x,
       count(*) AS area_cells, sum(held)::BIGINT AS area_listings
FROM reached
GROUP BY cell_y, cell_x, listings
