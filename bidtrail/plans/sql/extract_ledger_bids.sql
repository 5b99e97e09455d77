SELECT auction_id, auctions.end_date, lot_id, ledger_bid_id, user_id, amount, bid_time, bid_type
FROM entered_bids JOIN inventory USING (lot_id) JOIN auctions USING (auction_id)
WHERE year(auctions.end_date) = 2025 AND bid_time IS NOT NULL
