WITH ends AS (
    SELECT first(priced ORDER BY fetched_at, record_id) AS earliest,
           last(priced ORDER BY fetched_at, record_id) AS latest
    FROM priced
    GROUP BY listing_id)
SELECT latest.region AS region, earliest.price_bin AS first_bin, latest.price_bin AS last_bin,
       count(*) AS listings,
       count(*) FILTER (latest.price < earliest.price) AS cheaper,
       count(*) FILTER (latest.price > earliest.price) AS dearer
FROM ends
GROUP BY ALL
