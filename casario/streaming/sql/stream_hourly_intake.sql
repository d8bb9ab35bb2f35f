SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS files,
       sum(strlen(content))::BIGINT AS bytes,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_files,
       floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS max_delay_s
FROM parsed_files
GROUP BY hour_start
