WITH both_stores AS (
    SELECT 'archive' AS store, * FROM listings_archive WHERE created >= '2024-12-01' AND created < '2025-06-01'
    UNION ALL
    SELECT 'live', * FROM listings_live WHERE created >= '2025-06-01' AND created < '2026-01-01'
)
SELECT store, listing_id, title,
       try_cast(regexp_extract(url, '(?:^|/)[\x09-\x0d ]*([+-]?[0-9]+)[\x09-\x0d ]*$', 1) AS BIGINT) AS lot_id,
       url, house_id, category_id, name AS category_name, created, updated
FROM both_stores LEFT JOIN categories USING (category_id)
WHERE house_id = (SELECT house_id FROM houses WHERE program_id = '7001')
