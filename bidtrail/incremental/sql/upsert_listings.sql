SELECT *,
       (SELECT CASE WHEN bool_and(store = 'archive') THEN 'kept' WHEN bool_and(store = 'live') THEN 'inserted'
                    ELSE 'replaced' END
        FROM extract_listings e WHERE e.lot_id IS NOT DISTINCT FROM m.lot_id) AS change
FROM merge_listings m
