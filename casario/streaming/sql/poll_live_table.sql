SELECT poll::INTEGER AS poll, polls.crawl_date, count(landed.file_id) AS listings,
       count(DISTINCT region) AS regions, sum(price)::BIGINT AS price_sum
FROM (
    SELECT 0 AS poll, NULL::DATE AS crawl_date
    UNION ALL
    SELECT row_number() OVER (ORDER BY crawl_date), crawl_date FROM landing_files GROUP BY crawl_date
) AS polls
LEFT JOIN landed_clean AS landed ON landed.crawl_date <= polls.crawl_date
GROUP BY poll, polls.crawl_date
