WITH facts AS (
    SELECT category_name, user_source, month, lot_id, 0 AS paid FROM attributed_bids
    UNION ALL
    SELECT category_name, user_source, month, NULL, hammer_price FROM lot_outcomes WHERE winning_sign = 'win'
)
SELECT category_name, count(DISTINCT lot_id) AS lots, count(lot_id) AS bids,
       count(lot_id) FILTER (user_source = 'partner') AS partner_bids,
       sum(paid)::BIGINT AS winning_value, sum(if(user_source = 'partner', paid, 0))::BIGINT AS partner_value,
       partner_bids / bids AS partner_bid_share, partner_value / nullif(winning_value, 0) AS partner_value_share,
       (rank() OVER (ORDER BY partner_value DESC))::INT AS value_rank
FROM facts WHERE month NOT IN ('2025-06', '2025-07') GROUP BY category_name
