SELECT crawl_date, outcome, count(*) AS total
FROM (
    SELECT crawl_date, coalesce(replace(reason, 'size_placeholder', 'no_size'), 'clean') AS outcome
    FROM flats
    WHERE origin = 'landing'
    UNION ALL
    SELECT crawl_date, 'malformed_file' FROM parsed_files WHERE objects IS NULL)
GROUP BY crawl_date, outcome
