SELECT if(l.listing_id IS NULL, a.house_id, l.house_id) AS house_id,
       CASE WHEN l.listing_id IS NULL THEN 'archive_only'
            WHEN a.listing_id IS NULL THEN 'live_only'
            WHEN (a.title, a.url, a.house_id, a.category_id, a.created)
                 IS NOT DISTINCT FROM (l.title, l.url, l.house_id, l.category_id, l.created) THEN 'same'
            ELSE 'changed' END AS status,
       count(*) AS listings,
       count(*) FILTER ((a.created < '2025-06-01' OR l.created >= '2025-06-01') IS NOT TRUE) AS missed
FROM listings_archive a FULL JOIN listings_live l ON a.listing_id = l.listing_id
GROUP BY 1, 2
