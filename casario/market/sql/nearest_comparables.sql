WITH points AS (
    SELECT listing_id, price, size::BIGINT AS size,
           radians(longitude::DOUBLE) AS lat, radians(latitude::DOUBLE) AS lon
    FROM measured_listings
    WHERE cell_y IS NOT NULL),
pairs AS (
    SELECT a.listing_id, b.listing_id AS comparable_id,
           round(2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))))::INTEGER AS distance_m,
           b.price AS comparable_price
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.0002 AND a.lat + 0.0002
    WHERE a.listing_id <> b.listing_id AND 5 * abs(a.size - b.size) <= a.size)
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id)::INTEGER AS place,
       comparable_id, distance_m, comparable_price
FROM pairs
WHERE distance_m <= 1000
QUALIFY place <= 5
