SELECT ledger_bid_id, lot_id, user_id, amount, bid_time, bid_type,
       CASE WHEN EXISTS (FROM match_bids m WHERE m.lot_id = b.lot_id AND m.amount = b.amount) THEN 'rival_chosen'
            WHEN EXISTS (FROM match_bids m WHERE m.lot_id = b.lot_id) THEN 'amount_untracked'
            ELSE 'lot_untracked' END AS reason,
       ledger_bid_id IS NOT DISTINCT FROM winning_bid_id AS is_winning_bid
FROM extract_ledger_bids b JOIN extract_lot_results USING (lot_id)
WHERE NOT EXISTS (FROM match_bids m WHERE m.ledger_bid_id = b.ledger_bid_id)
