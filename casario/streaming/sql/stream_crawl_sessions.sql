WITH pauses AS (
    SELECT search_id, fetched_at, succeeded,
           fetched_at - lag(fetched_at) OVER (PARTITION BY search_id ORDER BY fetched_at) AS pause
    FROM fetches),
bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY search_id ORDER BY fetched_at) AS burst
    FROM pauses)
SELECT search_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (NOT succeeded) AS failures
FROM bursts
GROUP BY search_id, burst
