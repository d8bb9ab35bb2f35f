WITH spans AS (
    SELECT listing_id, price, size, advertiser_url, building, began, ended
    FROM measured_listings JOIN (
        SELECT listing_id, min(crawl_date) AS began, max(crawl_date) AS ended
        FROM measured
        GROUP BY listing_id) USING (listing_id))
SELECT DISTINCT ON (later.listing_id) later.listing_id, earlier.listing_id AS previous_id,
       (later.began - earlier.ended)::INTEGER AS gap_days, later.price, earlier.price AS previous_price
FROM spans later JOIN spans earlier USING (size, advertiser_url, building)
WHERE gap_days BETWEEN 1 AND 28
ORDER BY gap_days, previous_id DESC
