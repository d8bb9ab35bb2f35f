WITH numbers AS (
    SELECT DISTINCT record_id,
           CASE WHEN regexp_full_match(
                    size_text, ' *[0-9]{1,6}(,[0-9]+)? *(a *[0-9]{1,6}(,[0-9]+)? *)?m[²2] *')
                THEN regexp_extract_all(replace(split_part(size_text, 'm', 1), ',', '.'), '[0-9.]+')
           END::DOUBLE[] AS sizes,
           CASE WHEN regexp_full_match(numberOfRooms, ' *[0-9]{1,6} *(a *[0-9]{1,6} *)?')
                THEN regexp_extract_all(numberOfRooms, '[0-9]+')
           END::INTEGER[] AS rooms
    FROM sightings)
SELECT record_id, list_min(sizes) AS size_min, list_max(sizes) AS size_max,
       list_min(rooms) AS rooms_min, list_max(rooms) AS rooms_max
FROM numbers
