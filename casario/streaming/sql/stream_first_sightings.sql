SELECT DISTINCT ON (listing_id) listing_id, record_id, region, price, landed_at
FROM priced
ORDER BY landed_at, record_id
