WITH fields AS (
    SELECT DISTINCT record_id, crawl_date, name, description, numberOfRooms, numberOfBathroomsTotal,
           numberOfBedrooms, tourBookingPage, url, size_text AS floorSize, addressLocality,
           addressRegion, postalCode, streetAddress, latitude, longitude
    FROM sightings)
SELECT crawl_date, field, count(*) AS sightings,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (trim(value, ' ') = '') AS blank_values,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INTEGER AS max_length
FROM fields UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record_id, crawl_date))))
GROUP BY crawl_date, field
