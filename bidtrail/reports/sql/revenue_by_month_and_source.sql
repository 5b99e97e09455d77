WITH by_month AS (
    SELECT * REPLACE (unnest([month, 'Total']) AS month) FROM lot_outcomes WHERE winning_sign = 'win'
), by_both AS (
    SELECT * REPLACE (unnest([coalesce(user_source, 'uncertain'), 'Total']) AS user_source) FROM by_month
)
SELECT month, user_source, count(*) AS wins, count(DISTINCT user_id) AS buyers,
       sum(hammer_price)::BIGINT AS winning_value,
       coalesce(sum(buyers_premium), 0) AS buyers_premium, coalesce(sum(commission), 0) AS commission,
       coalesce(sum(total_commission), 0) AS total_commission, coalesce(sum(house_fee), 0) AS house_fee
FROM by_both GROUP BY month, user_source
