SELECT file_name, file_id, region, url, price, size
FROM landed_clean
JOIN (
    SELECT DISTINCT ON (file_name) file_name, file_id
    FROM parsed_files
    ORDER BY landed_at DESC, file_id DESC
) USING (file_id)
