-- DuckDB counterparts of the shared plans. Timestamps become plain UTC.
WITH
-- DuckDB's JSON reader lets trailing commas, NaN and Infinity pass, so they are ruled out by hand.
parsed_files AS (
    SELECT * EXCLUDE (document),
           CASE WHEN json_type(document) = 'OBJECT' THEN [document]
                WHEN json_type(document) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN json_extract(document, '$[*]') END AS objects
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at,
                          make_timestamp(epoch_us(landed_at)) AS landed_at),
               nullif(string_split(file_name, '_')[-2], '') AS region,
               CASE WHEN json_valid(content) AND NOT regexp_matches(
                        regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                    THEN content::JSON END AS document
        FROM landing_files)),
file_records AS (
    SELECT file_id, search_id, crawl_date, fetched_at, landed_at, region,
           unnest(objects) AS record, generate_subscripts(objects, 1) - 1 AS record_index
    FROM parsed_files),
fetches AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           coalesce(status_code = 200, false) AS succeeded,
           coalesce(status_code = 200 AND contains(html, 'application/ld+json'), false) AS has_data
    FROM fetched_pages),
latest_fetches AS (
    SELECT DISTINCT ON (crawl_date, region, page_number) crawl_date, region, page_number, fetch_id
    FROM fetches
    ORDER BY fetched_at DESC, fetch_id DESC),
page_markup AS (
    SELECT fetch_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT fetch_id, regexp_extract_all(
                   html, '(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)') AS pieces
        FROM fetches)),
blocks AS (
    SELECT fetch_id,
           (row_number() OVER (PARTITION BY fetch_id ORDER BY place) - 1)::INTEGER AS block_index,
           trim(regexp_extract(piece, '(?is)^[^>]*>(.*)</script\s*>$', 1), E' \t\r\n') AS body,
           json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') AS is_valid,
           CASE WHEN is_valid THEN body::JSON END AS record,
           CASE WHEN json_type(record, '$."@type"') = 'VARCHAR'
                THEN record ->> '$."@type"' END AS record_type
    FROM page_markup
    WHERE regexp_matches(piece, '(?i)</script\s*>$')
      AND regexp_matches(piece, '^<(?i:script)[^>]*\s(?i:type)\s*=\s*'
          || '("application/ld\+json"|''application/ld\+json''|application/ld\+json[\s>])')),
-- Flats for sale from all three stages of the feed, told apart by origin.
offered AS NOT MATERIALIZED (
    SELECT 'archive' AS origin, record_id, file_id, search_id, crawl_date,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           nullif(string_split(file_name, '_')[-2], '') AS region, to_json(jsonld) AS record
    FROM page_records
    UNION ALL BY NAME
    SELECT 'landing' AS origin, * FROM file_records
    UNION ALL BY NAME
    SELECT 'pages' AS origin, region, record FROM blocks JOIN latest_fetches USING (fetch_id)),
flats AS NOT MATERIALIZED (
    SELECT * EXCLUDE (record),
           record ->> '$.object.name' AS name,
           record ->> '$.object.description' AS description,
           record ->> '$.object.numberOfRooms' AS numberOfRooms,
           record ->> '$.object.numberOfBathroomsTotal' AS numberOfBathroomsTotal,
           record ->> '$.object.numberOfBedrooms' AS numberOfBedrooms,
           record ->> '$.object.tourBookingPage' AS tourBookingPage,
           record ->> '$.object.url' AS url,
           record ->> '$.object.floorSize.unitText' AS size_text,
           record ->> '$.object.address.addressLocality' AS addressLocality,
           record ->> '$.object.address.addressRegion' AS addressRegion,
           record ->> '$.object.address.postalCode' AS postalCode,
           record ->> '$.object.address.streetAddress' AS streetAddress,
           record ->> '$.object.geo.latitude' AS latitude,
           record ->> '$.object.geo.longitude' AS longitude,
           record ->> '$.participant.url' AS advertiser_url,
           regexp_extract(url, 'RS([0-9]+)', 1) AS price_text,
           TRY_CAST(price_text AS INTEGER) AS price,
           TRY_CAST(regexp_extract(url, '/id-([0-9]+)', 1) AS BIGINT) AS listing_id,
           CASE WHEN NOT contains(size_text, '--')
                THEN TRY_CAST(regexp_replace(size_text, '[^0-9]', '', 'g') AS INTEGER) END AS size,
           price / nullif(size, 0) AS price_per_sqm,
           CASE WHEN price < 100000 THEN '<100K'
                WHEN price < 500000 THEN (price // 100000) || '00K-' || (price // 100000 + 1) || '00K'
                ELSE '>=500K' END AS price_bin,
           CASE WHEN coalesce(price_text, '') = '' THEN 'no_price'
                WHEN size_text IS NULL THEN 'no_size'
                WHEN contains(size_text, '--') THEN 'size_placeholder' END AS reason,
           [CASE WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
                 THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INTEGER) END
            FOR text IN [numberOfRooms, numberOfBathroomsTotal, numberOfBedrooms]] AS counts,
           CASE WHEN regexp_matches(replace(streetAddress, ' ', ''), ',[0-9]')
                THEN replace(lower(streetAddress), ' ', '') END AS building,
           [CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN TRY_CAST(text AS DECIMAL(30, 25)) END
            FOR text IN [longitude, latitude]] AS point,
           CASE WHEN abs(point[1]) <= 90 AND abs(point[2]) <= 180 AND (point[1] <> 0 OR point[2] <> 0)
                THEN floor(point[1] * 100)::INTEGER END AS cell_y,
           CASE WHEN cell_y IS NOT NULL THEN floor(point[2] * 100)::INTEGER END AS cell_x
    FROM offered
    WHERE (record ->> '$."@type"') = 'SellAction'),
sightings AS (SELECT * FROM flats WHERE origin = 'archive'),
clean AS (SELECT * FROM sightings WHERE reason IS NULL),
landed_clean AS (SELECT * FROM flats WHERE origin = 'landing' AND reason IS NULL),
numbered AS (SELECT * FROM sightings WHERE listing_id > 0),
priced AS (SELECT * FROM numbered WHERE price > 0),
measured AS (SELECT * FROM priced WHERE size > 0),
numbered_listings AS (
    SELECT DISTINCT ON (listing_id) * FROM numbered ORDER BY fetched_at DESC, record_id DESC),
measured_listings AS (
    SELECT DISTINCT ON (listing_id) * FROM measured ORDER BY fetched_at DESC, record_id DESC),
crawl_prices AS (
    SELECT DISTINCT ON (search_id, crawl_date, listing_id) search_id, crawl_date, listing_id, price
    FROM priced
    ORDER BY fetched_at DESC, record_id DESC),
crawls AS (
    SELECT search_id, crawl_date,
           lag(crawl_date) OVER (PARTITION BY search_id ORDER BY crawl_date) AS previous_crawl
    FROM page_records
    GROUP BY search_id, crawl_date)
