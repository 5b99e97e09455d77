WITH sourced AS (
    SELECT f.* REPLACE (coalesce(source, inferred_source) AS source), f.source IS NOT NULL AS is_tracked
    FROM fill_untracked_sales f LEFT JOIN infer_user_source USING (user_id)
), judged AS (
    SELECT *,
           if(user_id IS NOT NULL AND first(source) OVER journey = 'partner', 'partner', source) AS user_source,
           hammer_price IS NOT NULL
               AND if(bool_or(ledger_bid_id = winning_bid_id) OVER (PARTITION BY lot_id),
                      ledger_bid_id = winning_bid_id, amount >= hammer_price) AS is_flagged
    FROM sourced
    WINDOW journey AS (PARTITION BY lot_id, user_id ORDER BY ts NULLS FIRST, amount NULLS FIRST, source NULLS FIRST)
), facts AS (
    SELECT month, coalesce(user_source, 'uncertain') AS user_source, 1 AS bid,
           CASE WHEN user_source IS NULL THEN 'none' WHEN user_source IS DISTINCT FROM source THEN 'first_touch'
                WHEN is_tracked THEN 'tracked' ELSE 'inferred' END AS basis,
           if(is_flagged AND row_number() OVER smallest = 1, hammer_price, NULL) AS paid
    FROM judged
    WINDOW smallest AS (
        PARTITION BY lot_id, user_id, is_flagged
        ORDER BY amount, ts NULLS FIRST, match_type, session_id NULLS FIRST, source NULLS FIRST
    )
    UNION ALL
    SELECT month, 'uncertain', 0, 'none', hammer_price FROM lot_outcomes WHERE match_type = 'synthetic'
)
SELECT user_source, basis, sum(bid)::BIGINT AS bids, count(paid) AS wins,
       coalesce(sum(paid), 0)::BIGINT AS winning_value
FROM facts WHERE month NOT IN ('2025-06', '2025-07') GROUP BY ALL
