SELECT price_tier, calculation_method, is_partner_win, count(*) AS lots, sum(hammer_price)::BIGINT AS hammer_value,
       count(uplift) AS lots_with_uplift, count(*) FILTER (uplift < 0) AS negative_lots,
       sum(uplift)::BIGINT AS total_uplift, quantile_disc(uplift, 0.5) AS median_uplift,
       total_uplift / nullif(hammer_value, 0) AS uplift_share
FROM price_uplift WHERE month NOT IN ('2025-06', '2025-07') GROUP BY 1, 2, 3
