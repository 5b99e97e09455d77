WITH tracker AS (SELECT lot_id, list(amount) AS tracked FROM clean_bids WHERE lot_id IS NOT NULL GROUP BY lot_id),
     ledger AS (SELECT lot_id, list(amount) AS entered FROM extract_ledger_bids GROUP BY lot_id),
     sales AS (SELECT lot_id, hammer_price FROM normalize_amounts WHERE hammer_price IS NOT NULL)
SELECT lot_id, coalesce(len(tracked), 0) AS tracked_bids, coalesce(len(entered), 0) AS ledger_bids,
       list_max(tracked) AS tracked_top, list_max(entered) AS ledger_top,
       coalesce(list_unique(list_intersect(tracked, entered)), 0)::BIGINT AS shared_amounts, hammer_price,
       CASE WHEN tracked IS NULL AND entered IS NULL THEN 'sale_only' WHEN tracked IS NULL THEN 'ledger_only'
            WHEN entered IS NULL THEN 'tracker_only' ELSE 'both' END AS status
FROM tracker FULL JOIN ledger USING (lot_id) FULL JOIN sales USING (lot_id)
