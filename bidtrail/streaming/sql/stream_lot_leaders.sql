WITH lots AS (
    SELECT program_id, url_id AS lot_id, max(amount) AS amount,
           list(DISTINCT amount ORDER BY amount DESC)[2] AS second_amount,
           max(amount) FILTER (source = 'partner') AS partner_high, max(ts) AS last_ts
    FROM placed_bids WHERE ts IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT program_id, lot_id, amount AS high_amount, ts AS leader_ts, session_id AS leader_session_id,
       source AS leader_source, second_amount, partner_high, last_ts
FROM lots JOIN stream_first_bids USING (program_id, lot_id, amount)
