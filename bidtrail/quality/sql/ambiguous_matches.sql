SELECT ledger_bid_id, lot_id, amount, source, user_id, gap_seconds,
       ledger_bid_id IN (SELECT ledger_bid_id FROM match_bids WHERE has_ledger_match) AS chosen,
       count(DISTINCT user_id) OVER bid AS rival_users
FROM match_candidates
WHERE gap_seconds <= 1
WINDOW bid AS (PARTITION BY lot_id, amount)
QUALIFY count(*) OVER bid > 1
