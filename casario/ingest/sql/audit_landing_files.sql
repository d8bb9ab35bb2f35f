SELECT file_id, region,
       TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.json$', 1) AS INTEGER) AS page_number,
       CASE WHEN objects IS NULL THEN 'malformed' WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       coalesce(len(objects), 0)::INTEGER AS records,
       (SELECT count(*) FROM file_records r
        WHERE r.file_id = f.file_id AND (record ->> '$."@type"') = 'SellAction')::INTEGER
           AS sell_actions,
       strlen(content) AS bytes
FROM parsed_files f
