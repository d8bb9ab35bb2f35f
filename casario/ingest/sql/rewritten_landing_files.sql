WITH paths AS (
    SELECT crawl_date, file_name, count(*)::INTEGER AS versions,
           first(file_id ORDER BY landed_at, file_id) AS first_file_id,
           last(file_id ORDER BY landed_at, file_id) AS last_file_id,
           first(content ORDER BY landed_at, file_id) <> last(content ORDER BY landed_at, file_id)
               AS content_differs
    FROM landing_files
    GROUP BY crawl_date, file_name
    HAVING count(*) > 1),
for_sale AS (SELECT file_id FROM file_records WHERE (record ->> '$."@type"') = 'SellAction')
SELECT * EXCLUDE (content_differs),
       (SELECT count(*) FROM for_sale WHERE file_id = first_file_id)::INTEGER AS first_listings,
       (SELECT count(*) FROM for_sale WHERE file_id = last_file_id)::INTEGER AS last_listings,
       content_differs
FROM paths
