SELECT search_id, crawl_date, count(*) AS fetches, count(DISTINCT page_number) AS pages,
       count(DISTINCT page_number) FILTER (attempts > 1) AS retried_pages,
       count(*) FILTER (status_code IS NULL) AS no_answer,
       count(*) FILTER (status_code <> 200) AS http_errors,
       count(*) FILTER (succeeded AND NOT has_data) AS no_data,
       count(*) FILTER (has_data) AS with_data,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at
FROM (SELECT *, count(*) OVER (PARTITION BY search_id, crawl_date, page_number) AS attempts FROM fetches)
GROUP BY search_id, crawl_date
