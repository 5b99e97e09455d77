WITH paths AS (
    SELECT lot_id, user_id, list(source ORDER BY ts NULLS FIRST, amount NULLS FIRST, source) AS path
    FROM attributed_bids WHERE source IS NOT NULL GROUP BY ALL
), wins AS (
    SELECT hammer_price, user_source, first_source, coalesce(path, ['uncertain']) AS touches
    FROM lot_outcomes LEFT JOIN paths USING (lot_id, user_id) LEFT JOIN infer_user_source USING (user_id)
    WHERE winning_sign = 'win' AND month NOT IN ('2025-06', '2025-07')
), credits(model, source, weight, price) AS (
    SELECT 'linear', unnest(touches), 1 / len(touches), hammer_price FROM wins
    UNION ALL SELECT 'reported', user_source, 1, hammer_price FROM wins
    UNION ALL SELECT 'first_touch', touches[1], 1, hammer_price FROM wins
    UNION ALL SELECT 'last_touch', touches[-1], 1, hammer_price FROM wins
    UNION ALL SELECT 'first_ever', first_source, 1, hammer_price FROM wins
)
SELECT model, coalesce(source, 'uncertain') AS source, sum(weight) AS wins, sum(weight * price) AS winning_value
FROM credits GROUP BY ALL
