SELECT DISTINCT record_id,
       CASE WHEN contains(streetAddress, ',') THEN nullif(trim(regexp_replace(
           lower(nfc_normalize(split_part(streetAddress, ',', 1))), ' +', ' ', 'g'), ' '), '')
       END AS street,
       CASE WHEN street IS NOT NULL
            THEN nullif(regexp_extract(split_part(streetAddress, ',', 2), '^ *([0-9]+)', 1), '')
       END AS house_number,
       CASE WHEN regexp_full_match(postalCode, ' *[0-9]{5}-?[0-9]{3} *')
             AND regexp_matches(postalCode, '[1-9]')
            THEN left(trim(postalCode), 5) || '-' || right(trim(postalCode), 3)
       END AS postal_code
FROM sightings
