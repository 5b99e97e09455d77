WITH facts AS (
    SELECT user_id, user_source, lot_id, session_id, ts FROM attributed_bids
    UNION ALL BY NAME
    SELECT user_id, hammer_price AS paid FROM lot_outcomes WHERE winning_sign = 'win'
)
SELECT user_id, coalesce(inferred_source, 'uncertain') AS usual_source,
       count(lot_id) AS bids, count(*) FILTER (user_source = 'partner') AS partner_bids,
       count(DISTINCT lot_id) AS lots, count(DISTINCT session_id) AS sessions,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(paid) AS wins, coalesce(sum(paid), 0)::BIGINT AS winning_value, wins = 0 AS is_underbidder
FROM facts LEFT JOIN infer_user_source USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY 1, 2
