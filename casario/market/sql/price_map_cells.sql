SELECT cell_y, cell_x, count(*) AS listings, median(price_per_sqm) AS median_price_per_sqm
FROM measured_listings
WHERE cell_y IS NOT NULL
GROUP BY cell_y, cell_x
