SELECT DISTINCT ON (failure.fetch_id) failure.fetch_id, failure.search_id, failure.page_number,
       retry.fetch_id AS retry_id,
       ((epoch_us(retry.fetched_at) - epoch_us(failure.fetched_at)) // 1000000)::INTEGER AS wait_s
FROM fetches failure
LEFT JOIN fetches retry ON retry.succeeded AND retry.search_id = failure.search_id
      AND retry.crawl_date = failure.crawl_date AND retry.page_number = failure.page_number
      AND retry.fetched_at > failure.fetched_at
      AND retry.fetched_at <= failure.fetched_at + INTERVAL 1 HOUR
WHERE NOT failure.succeeded
ORDER BY retry.fetched_at, retry.fetch_id
