-- The wide funnel of each month on its own, and of the report months together as period 'report'.
WITH months AS (
    SELECT printf('2025-%02d', i) AS month FROM range(1, 13) AS numbers(i)
), periods AS (
    SELECT month, month AS period FROM months
    UNION ALL SELECT month, 'report' FROM months WHERE month NOT IN ('2025-06', '2025-07')
), facts AS (
    SELECT * REPLACE (coalesce(user_source, 'uncertain') AS user_source)
    FROM (
        SELECT 'bid' AS kind, month, user_source, user_id, lot_id FROM attributed_bids
        UNION ALL BY NAME
        SELECT winning_sign AS kind, month, user_source, user_id, lot_id,
               hammer_price, buyers_premium, commission, total_commission
        FROM lot_outcomes
        UNION ALL BY NAME
        SELECT 'uplift' AS kind, month, user_source, uplift FROM price_uplift
        WHERE lot_id IN (SELECT lot_id FROM lot_outcomes WHERE winning_sign = 'win')
        UNION ALL BY NAME
        SELECT 'registration' AS kind, strftime(ts, '%Y-%m') AS month, source AS user_source, session_id
        FROM extract_registrations
    ) JOIN periods USING (month)
), judged AS (
    SELECT *,
           bool_or(kind = 'win') OVER (PARTITION BY period, user_id) AS is_buyer,
           count(DISTINCT lot_id) OVER (PARTITION BY period, kind, user_source, user_id) AS own_lots
    FROM facts
), by_source AS (
    SELECT period, user_source,
           count(session_id) AS registered,
           count(DISTINCT user_id) FILTER (kind = 'bid') AS bidders,
           count(*) FILTER (kind = 'bid') AS bid,
           count(DISTINCT user_id) FILTER (kind = 'bid' AND NOT is_buyer) AS unique_underbidders,
           count(DISTINCT user_id) FILTER (kind = 'bid' AND own_lots > 1) AS users_bid_more_than_one_lot,
           count(DISTINCT user_id) FILTER (kind = 'win') AS winners,
           count(DISTINCT lot_id) FILTER (kind = 'win') AS total_winning_lots,
           coalesce(sum(hammer_price) FILTER (kind = 'win'), 0) AS total_winning_value,
           coalesce(sum(buyers_premium) FILTER (kind = 'win'), 0) AS buyers_premium,
           coalesce(sum(commission) FILTER (kind = 'win'), 0) AS commission,
           coalesce(sum(total_commission), 0) AS total_commission,
           coalesce(sum(uplift), 0) AS uplift
    FROM judged GROUP BY ALL
), with_totals AS (
    SELECT * FROM by_source
    UNION ALL
    SELECT period, 'Total', sum(COLUMNS(* EXCLUDE (period, user_source))) FROM by_source GROUP BY period
)
SELECT period, user_source,
       (SELECT count(*) FROM extract_clicks JOIN periods p ON strftime(ts, '%Y-%m') = month
        WHERE p.period = w.period) AS clicks,
       (SELECT count(DISTINCT lot_id) FROM facts f WHERE kind = 'bid' AND f.period = w.period)
           AS total_items_with_bids,
       registered::BIGINT AS registered, bidders::BIGINT AS bidders, bid::BIGINT AS bid,
       unique_underbidders::BIGINT AS unique_underbidders,
       coalesce((200 * bid + bidders) // nullif(2 * bidders, 0) / 100, if(user_source = 'Total', NULL, 0))
           AS avg_bids_per_user,
       users_bid_more_than_one_lot::BIGINT AS users_bid_more_than_one_lot, winners::BIGINT AS winners,
       total_winning_lots::BIGINT AS total_winning_lots, total_winning_value::BIGINT AS total_winning_value,
       (200 * total_winning_lots + winners) // nullif(2 * winners, 0) / 100 AS avg_winning_lots_per_user,
       buyers_premium, commission, total_commission, uplift::BIGINT AS uplift
FROM with_totals w
