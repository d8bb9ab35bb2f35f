WITH located AS (
    SELECT listing_id, region, price, size, price_per_sqm,
           radians(TRY_CAST(longitude AS DOUBLE)) AS lat, radians(TRY_CAST(latitude AS DOUBLE)) AS lon
    FROM measured_listings
    WHERE cell_y IS NOT NULL AND regexp_full_match(size_text, '[0-9]+m²')),
distances AS (
    SELECT own.listing_id, other.listing_id AS other_id,
           {rate: other.price_per_sqm, price: other.price, size: other.size} AS comparable,
           round(2 * 6371000 * asin(sqrt(least(1, sin((other.lat - own.lat) / 2) ** 2
               + cos(own.lat) * cos(other.lat) * sin((other.lon - own.lon) / 2) ** 2)))) AS metres
    FROM located AS own JOIN located AS other
      ON other.lat BETWEEN own.lat - 0.0002 AND own.lat + 0.0002
    WHERE own.listing_id <> other.listing_id AND 5 * abs(other.size::BIGINT - own.size) <= own.size),
going_rates AS (
    SELECT listing_id, list_sort(list(comparable ORDER BY metres, other_id)[1:5])[3] AS middle
    FROM distances
    WHERE metres <= 1000
    GROUP BY listing_id
    HAVING count(*) >= 5)
SELECT listing_id, region, price, size, price_per_sqm, middle.rate AS going_rate,
       1 - price_per_sqm / going_rate AS discount
FROM located JOIN going_rates USING (listing_id)
WHERE 5 * price::HUGEINT * middle.size <= 4 * middle.price::HUGEINT * size
