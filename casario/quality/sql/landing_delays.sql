SELECT crawl_date, count(*) AS records,
       count(*) FILTER (seconds > 3600) AS over_an_hour,
       count(*) FILTER (seconds > 24 * 3600) AS over_a_day,
       count(*) FILTER (seconds > 7 * 24 * 3600) AS over_a_week,
       floor(max(seconds))::BIGINT AS max_delay_s
FROM (
    SELECT crawl_date, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS seconds
    FROM page_records)
GROUP BY crawl_date
