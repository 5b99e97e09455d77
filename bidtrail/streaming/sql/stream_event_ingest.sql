WITH amounts AS (
    SELECT DISTINCT category, action, value, amount, true AS is_bid FROM placed_bids
), routed AS (
    SELECT *,
           CASE WHEN ts IS NULL OR NOT EXISTS (FROM houses h WHERE h.program_id = e.program_id) THEN 'rejected'
                WHEN is_bid THEN 'bid'
                WHEN category = 'registration' AND action = 'completed' THEN 'registration' END AS route
    FROM event_log e LEFT JOIN amounts USING (category, action, value)
)
SELECT route, program_id, strftime(ts, '%Y-%m') AS month, count(*) AS row_count,
       sum(amount) FILTER (route = 'bid')::BIGINT AS amount_sum
FROM routed WHERE route IS NOT NULL GROUP BY ALL
