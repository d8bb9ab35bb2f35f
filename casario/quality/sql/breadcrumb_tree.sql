WITH crumbs AS (
    SELECT DISTINCT record_id, file_id, unnest(jsonld.itemListElement) AS crumb,
           generate_subscripts(jsonld.itemListElement, 1) AS place
    FROM page_records
    WHERE jsonld."@type" = 'BreadcrumbList'),
links AS (
    SELECT file_id, crumb.item."@id" AS child_path, crumb.item.name AS name,
           lag(child_path) OVER (PARTITION BY record_id ORDER BY TRY_CAST(crumb.position AS INTEGER), place)
               AS parent_path
    FROM crumbs
    WHERE crumb.item."@id" IS NOT NULL AND regexp_full_match(crumb.position, '[0-9]{1,9}'))
SELECT parent_path, child_path, min(name) AS child_name, count(DISTINCT file_id) AS files
FROM links
GROUP BY parent_path, child_path
