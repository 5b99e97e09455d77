SELECT label, url, lot_id, amount, source, session_id, ts,
       CASE WHEN lot_id IS NULL THEN 'unfilled'
            WHEN EXISTS (FROM extract_ledger_bids e WHERE e.lot_id = t.lot_id AND e.amount = t.amount) THEN 'confirmed'
            ELSE 'unconfirmed' END AS verdict
FROM extract_tracked_bids t
WHERE NOT EXISTS (FROM placed_bids p WHERE p.url = t.url AND url_id IS NOT NULL)
