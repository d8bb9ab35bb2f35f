WITH pairs AS (
    SELECT DISTINCT record_id, latitude, longitude,
           [CASE WHEN regexp_full_match(text, ' *-?[0-9]+([.,][0-9]+)? *')
                 THEN TRY_CAST(replace(text, ',', '.') AS DOUBLE) END
            FOR text IN [latitude, longitude]] AS pair
    FROM sightings)
SELECT record_id,
       CASE WHEN coalesce(trim(latitude, ' '), '') = '' OR coalesce(trim(longitude, ' '), '') = ''
              OR (pair[1] = 0 AND pair[2] = 0) THEN 'missing'
            WHEN pair[1] BETWEEN -34 AND 6 AND pair[2] BETWEEN -74 AND -34 THEN 'ok'
            WHEN pair[2] BETWEEN -34 AND 6 AND pair[1] BETWEEN -74 AND -34 THEN 'swapped'
            ELSE 'invalid' END AS status,
       CASE status WHEN 'ok' THEN pair[1] WHEN 'swapped' THEN pair[2] END AS lat,
       CASE status WHEN 'ok' THEN pair[2] WHEN 'swapped' THEN pair[1] END AS lon
FROM pairs
