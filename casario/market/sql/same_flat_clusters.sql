WITH RECURSIVE links AS (
    SELECT a.listing_id AS one, b.listing_id AS other
    FROM measured_listings a JOIN measured_listings b USING (size, description)
    WHERE description <> ''
    UNION
    SELECT a.listing_id, b.listing_id
    FROM measured_listings a JOIN measured_listings b USING (size, building)),
reached AS (
    SELECT listing_id, listing_id AS member FROM measured_listings
    UNION
    SELECT listing_id, other FROM reached JOIN links ON one = member)
SELECT listing_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY listing_id
