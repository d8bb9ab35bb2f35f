SELECT file_id, record_index::INTEGER AS record_index,
       record ->> '$."@type"' AS record_type,
       record ->> '$.object.url' AS listing_url,
       record ->> '$.object.numberOfRooms' AS rooms_text,
       record ->> '$.object.address.addressCountry.name' AS country,
       record ->> '$.offers.offerCount' AS offer_count,
       CASE WHEN json_type(record, '$.itemListElement') = 'ARRAY'
            THEN json_array_length(record, '$.itemListElement')::INTEGER END AS breadcrumbs,
       CASE WHEN json_type(record, '$.sameAs') = 'ARRAY'
            THEN json_array_length(record, '$.sameAs')::INTEGER END AS links
FROM file_records
