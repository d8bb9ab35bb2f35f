SELECT window_start, region, count(*) AS sightings, avg(price_per_sqm) AS mean_price_per_sqm
FROM (
    SELECT DISTINCT record_id, region, price_per_sqm,
           date_trunc('week', fetched_at)::TIMESTAMP - to_days(unnest([0, 7])) AS window_start
    FROM measured)
GROUP BY window_start, region
