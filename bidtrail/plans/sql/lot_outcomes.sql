WITH highest_of_unwon AS (
    SELECT * FROM clean_outcomes
    WINDOW lot AS (PARTITION BY lot_id)
    QUALIFY bool_and(winning_sign = 'not_win') OVER lot AND amount = max(amount) OVER lot AND amount < hammer_price
), completed AS (
    SELECT * FROM clean_outcomes
    UNION ALL BY NAME
    SELECT * EXCLUDE (url, source, user_source, session_id, ts, bid_type)
             REPLACE ('win' AS winning_sign, hammer_price AS amount, winning_bid_id AS ledger_bid_id,
                      winner_id AS user_id, 'synthetic' AS match_type, false AS has_ledger_match)
    FROM highest_of_unwon
)
SELECT *,
       if(winning_sign = 'win', buyers_premium + commission, NULL) AS total_commission,
       if(winning_sign = 'win', round(hammer_price::DECIMAL(20, 0) * 0.015, 2)::DOUBLE, NULL) AS house_fee
FROM completed
