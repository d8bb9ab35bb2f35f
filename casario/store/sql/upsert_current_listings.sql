SELECT listing_id,
       last(search_id ORDER BY fetched_at, price, size, search_id) AS search_id,
       last(price ORDER BY fetched_at, price, size, search_id) AS price,
       last(size ORDER BY fetched_at, price, size, search_id) AS size,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       CASE WHEN bool_and(origin = 'landing') THEN 'inserted'
            WHEN bool_and(origin = 'archive') THEN 'kept'
            ELSE 'matched' END AS action
FROM flats
WHERE origin <> 'pages' AND listing_id > 0 AND price > 0 AND size > 0
GROUP BY listing_id
