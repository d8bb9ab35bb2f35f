WITH leaves AS (
    SELECT file_id, crawl_date,
           regexp_replace(replace(node.fullkey[3:], '"', ''), '\[[0-9]+\]', '[]', 'g') AS path,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
               AS json_type
    FROM file_records, json_tree(record) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL'))
SELECT path, json_type, count(*) AS leaves, count(DISTINCT file_id) AS files,
       min(crawl_date) AS first_crawl,
       regexp_full_match(path, concat_ws('|',
           '@context|@type|description|image|location|logo|name|url|sameAs\[\]',
           'itemListElement\[\]\.(@type|position|item\.(@id|name))',
           'offers\.(@type|highPrice|lowPrice|offerCount|priceCurrency)',
           'participant\.(@type|name|url)',
           'object\.(@type|name|description|url|tourBookingPage)',
           'object\.numberOf(Rooms|BathroomsTotal|Bedrooms)',
           'object\.floorSize\.(@type|unitCode|unitText)',
           'object\.geo\.(@type|latitude|longitude)',
           'object\.address\.(@type|addressLocality|addressRegion|postalCode|streetAddress)',
           'object\.address\.addressCountry\.(@type|name)')) AS declared
FROM leaves
GROUP BY path, json_type
