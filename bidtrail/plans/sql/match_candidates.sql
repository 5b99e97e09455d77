-- Every ledger bid with the lot and amount of a tracked bid.
SELECT lot_id, amount, source, ledger_bid_id, user_id, bid_type,
       abs(date_diff('second', date_trunc('second', ts), date_trunc('second', bid_time))) AS gap_seconds
FROM attach_bids JOIN extract_ledger_bids USING (lot_id, amount)
WHERE url IS NOT NULL
