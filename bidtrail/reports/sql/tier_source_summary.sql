WITH facts AS (
    SELECT price_tier, user_source, month, lot_id, user_id FROM tiered_bids
    UNION ALL BY NAME
    SELECT price_tier, user_source, month, if(winning_sign = 'win', hammer_price, NULL) AS paid FROM tiered_outcomes
), counted AS (
    SELECT price_tier, coalesce(user_source, 'uncertain') AS user_source,
           count(lot_id) AS bids, count(DISTINCT user_id) AS bidders, count(DISTINCT lot_id) AS lots,
           count(paid) AS wins, coalesce(sum(paid), 0)::BIGINT AS winning_value
    FROM facts WHERE month NOT IN ('2025-06', '2025-07') GROUP BY ALL
)
SELECT *, bids / nullif(sum(bids) OVER tier, 0) AS bid_share,
       winning_value / nullif(sum(winning_value) OVER tier, 0) AS value_share
FROM counted WINDOW tier AS (PARTITION BY price_tier)
