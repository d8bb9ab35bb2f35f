SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY price_per_sqm, listing_id)::INTEGER AS place,
       listing_id, price, size, price_per_sqm
FROM measured_listings
WHERE price BETWEEN 100000 AND 500000 AND regexp_full_match(size_text, '[0-9]+m²')
QUALIFY place <= 10
