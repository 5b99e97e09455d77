WITH wins AS (
    SELECT lot_id, match_type, user_id, row_number() OVER (PARTITION BY lot_id) AS nth
    FROM lot_outcomes WHERE winning_sign = 'win'
)
SELECT month, count(DISTINCT lot_id) AS sold_lots,
       sum(if(nth > 1, 0, hammer_price))::BIGINT AS ledger_value,
       sum(if(nth > 0, hammer_price, 0))::BIGINT AS attributed_value,
       count(*) FILTER (nth = 2) AS multi_win_lots,
       sum(if(nth > 1, hammer_price, 0))::BIGINT AS double_counted_value,
       sum(if(nth IS NULL, hammer_price, 0))::BIGINT AS lost_value,
       count(*) FILTER (match_type = 'synthetic') AS synthetic_wins,
       count(*) FILTER (match_type = 'winning') AS stand_in_wins,
       count(*) FILTER (user_id <> winner_id) AS wrong_buyer_wins
FROM normalize_amounts LEFT JOIN wins USING (lot_id)
WHERE hammer_price IS NOT NULL
GROUP BY month
