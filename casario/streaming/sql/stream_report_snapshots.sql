SELECT snapshot.crawl_date, region, count(*) AS listings,
       format('{:,.2f}', avg(price_per_sqm)) AS mean_price_per_sqm,
       rank() OVER (PARTITION BY snapshot.crawl_date ORDER BY mean_price_per_sqm DESC NULLS LAST)::INTEGER
           AS rank
FROM (SELECT DISTINCT crawl_date FROM page_records) snapshot
JOIN clean ON clean.crawl_date <= snapshot.crawl_date
GROUP BY snapshot.crawl_date, region
