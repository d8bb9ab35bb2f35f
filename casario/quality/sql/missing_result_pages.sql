WITH expected AS (
    SELECT search_id, crawl_date, unnest(generate_series(1, max(page_number))) AS page_number
    FROM fetches
    GROUP BY search_id, crawl_date),
missing AS (
    SELECT search_id, crawl_date, page_number, count(fetch_id) AS requests,
           page_number - row_number() OVER (PARTITION BY search_id, crawl_date ORDER BY page_number)
               AS gap
    FROM expected LEFT JOIN fetches USING (search_id, crawl_date, page_number)
    GROUP BY search_id, crawl_date, page_number
    HAVING count(*) FILTER (has_data) = 0)
SELECT search_id, crawl_date, min(page_number)::INTEGER AS first_page,
       max(page_number)::INTEGER AS last_page,
       (count(*) FILTER (requests = 0))::INTEGER AS never_requested
FROM missing
GROUP BY search_id, crawl_date, gap
