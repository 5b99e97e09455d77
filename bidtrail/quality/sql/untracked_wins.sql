SELECT lot_id, month, hammer_price, w.user_id, user_source, match_type, e.bid_type, bid_time
FROM lot_outcomes w LEFT JOIN extract_ledger_bids e USING (lot_id, ledger_bid_id)
WHERE winning_sign = 'win' AND url IS NULL
