WITH chosen AS (
    SELECT DISTINCT ON (lot_id, amount) * EXCLUDE (source)
    FROM match_candidates
    ORDER BY greatest(gap_seconds, 1), ledger_bid_id::VARCHAR
)
SELECT lot_id, amount, month, ts, session_id, source, ledger_bid_id, user_id, bid_type,
       ledger_bid_id IS NOT NULL AS has_ledger_match,
       CASE WHEN gap_seconds <= 1 THEN 'strict' WHEN gap_seconds > 1 THEN 'relaxed' ELSE 'unmatched' END
           AS match_type,
       gap_seconds
FROM attach_bids LEFT JOIN chosen USING (lot_id, amount)
WHERE url IS NOT NULL
