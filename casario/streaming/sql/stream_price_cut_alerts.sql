WITH arrivals AS (SELECT DISTINCT record_id, listing_id, fetched_at, landed_at, price FROM priced),
accepted AS (
    SELECT * FROM arrivals a
    WHERE NOT EXISTS (
        FROM arrivals b
        WHERE b.listing_id = a.listing_id
          AND (b.landed_at, b.record_id) < (a.landed_at, a.record_id)
          AND (b.fetched_at, b.record_id) > (a.fetched_at, a.record_id)))
SELECT record_id, listing_id, fetched_at,
       lag(price) OVER (PARTITION BY listing_id ORDER BY landed_at, record_id) AS old_price,
       price AS new_price
FROM accepted
QUALIFY 100 * new_price::BIGINT <= 95 * old_price::BIGINT
