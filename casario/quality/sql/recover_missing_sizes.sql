WITH mentions AS (
    SELECT DISTINCT record_id,
           [TRY_CAST(regexp_extract(text, '(?:^|[^0-9.,])([1-9][0-9]{1,2}) ?[mM][²2]', 1) AS INTEGER)
            FOR text IN [url, name, description]] AS found
    FROM sightings
    WHERE size_text IS NULL OR contains(size_text, '--') OR NOT regexp_matches(size_text, '[1-9]'))
SELECT record_id, coalesce(found[1], found[2], found[3]) AS size,
       CASE WHEN found[1] IS NOT NULL THEN 'url'
            WHEN found[2] IS NOT NULL THEN 'name'
            WHEN found[3] IS NOT NULL THEN 'description' END AS source
FROM mentions
