SELECT listing_id, record_id, region, price, size, first_seen, fetched_at AS last_seen, lowest_price
FROM measured_listings JOIN (
    SELECT listing_id, min(fetched_at) AS first_seen, min(price) AS lowest_price
    FROM measured
    GROUP BY listing_id) USING (listing_id)
