SELECT listing_id, count(*)::INTEGER AS regions, sum(seen)::BIGINT AS sightings,
       first(region ORDER BY seen DESC, region) AS home_region, max(seen) AS home_sightings
FROM (
    SELECT listing_id, region, count(DISTINCT record_id) AS seen
    FROM numbered
    WHERE region IS NOT NULL
    GROUP BY listing_id, region)
GROUP BY listing_id
HAVING count(*) > 1
