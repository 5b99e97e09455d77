SELECT user_source, winners, total_winning_lots, total_winning_value, avg_winning_lots_per_user,
       buyers_premium, commission, total_commission, uplift
FROM funnel_wide
WHERE user_source IN (
    SELECT coalesce(user_source, 'uncertain') FROM lot_outcomes WHERE month NOT IN ('2025-06', '2025-07')
)
