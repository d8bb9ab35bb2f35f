SELECT region, counts[1] AS rooms, count(*) AS listings, min(price) AS min_price,
       max(price) AS max_price
FROM landed_clean
GROUP BY region, rooms
