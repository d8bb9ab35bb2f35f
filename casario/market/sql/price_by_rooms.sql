SELECT region, counts[1] AS rooms, count(*) AS listings, median(price) AS median_price,
       median(size) AS median_size, median(price_per_sqm) AS median_price_per_sqm
FROM measured_listings
GROUP BY region, rooms
