WITH changes AS (
    SELECT *, price IS DISTINCT FROM
                  lag(price) OVER (PARTITION BY listing_id ORDER BY fetched_at, record_id) AS changed
    FROM (SELECT DISTINCT listing_id, fetched_at, record_id, price FROM priced)),
runs AS (
    SELECT *, (count(*) FILTER (changed)
                  OVER (PARTITION BY listing_id ORDER BY fetched_at, record_id))::INTEGER AS version
    FROM changes)
SELECT listing_id, version, price, lag(price) OVER in_order AS previous_price,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER in_order AS valid_to,
       count(*) AS sightings
FROM runs
GROUP BY listing_id, version, price
WINDOW in_order AS (PARTITION BY listing_id ORDER BY version)
