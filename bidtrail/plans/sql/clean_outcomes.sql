WITH smallest_wins AS (
    SELECT DISTINCT ON (lot_id, user_id) *
    FROM flag_winners
    WHERE winning_sign = 'win'
    ORDER BY amount NULLS FIRST, ts NULLS FIRST, match_type, session_id NULLS FIRST, source NULLS FIRST
)
SELECT * REPLACE (hammer_price AS amount) FROM smallest_wins
UNION ALL
SELECT * FROM flag_winners
WHERE winning_sign = 'not_win' AND NOT (user_id IS NULL AND (amount IS NULL OR amount > hammer_price))
