SELECT ledger_bid_id, user_id, lot_id, e.amount, bid_time, ts, session_id, source,
       abs(date_diff('second', date_trunc('second', ts), date_trunc('second', bid_time))) AS gap_seconds
FROM placed_bids t JOIN entered_bids e ON url_id = lot_id AND t.amount = e.amount
WHERE program_id = '7001' AND gap_seconds <= 1
