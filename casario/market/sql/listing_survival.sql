WITH spans AS (
    SELECT search_id, (max(crawl_date) - min(crawl_date))::INTEGER AS days,
           max(crawl_date) < (SELECT max(crawl_date) FROM crawls c WHERE c.search_id = n.search_id)
               AS has_ended
    FROM numbered n
    GROUP BY search_id, listing_id),
steps AS (
    SELECT search_id, days,
           (SELECT count(*) FROM spans o WHERE o.search_id = s.search_id AND o.days >= s.days) AS at_risk,
           count(*) FILTER (has_ended) AS ended
    FROM spans s
    GROUP BY search_id, days)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY search_id ORDER BY days) AS survival
FROM steps
