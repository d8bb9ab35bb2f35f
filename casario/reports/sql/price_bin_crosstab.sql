SELECT region, crawl_date,
       count(*) FILTER (price < 100000) AS under_100k,
       count(*) FILTER (price // 100000 = 1) AS from_100k,
       count(*) FILTER (price // 100000 = 2) AS from_200k,
       count(*) FILTER (price // 100000 = 3) AS from_300k,
       count(*) FILTER (price // 100000 = 4) AS from_400k,
       count(*) FILTER (price >= 500000 OR price IS NULL) AS from_500k,
       count(*) AS total
FROM clean
GROUP BY region, crawl_date
