WITH facts AS (
    SELECT * FROM (
        SELECT 'click' AS kind, program_id, ts FROM click_log
        UNION ALL BY NAME
        SELECT 'registration' AS kind, program_id, ts, source FROM event_log
        WHERE category = 'registration' AND action = 'completed' AND session_id IS NOT NULL
        UNION ALL BY NAME
        SELECT 'bid' AS kind, program_id, ts, source, lot_id, session_id FROM all_houses_clean_bids
    ) WHERE program_id IS NOT NULL AND year(ts) = 2025 AND month(ts) NOT IN (6, 7)
)
SELECT program_id, house_name, is_client,
       count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'registration') AS registered,
       count(*) FILTER (kind = 'registration' AND source = 'partner') AS partner_registered,
       count(*) FILTER (kind = 'bid') AS bids,
       count(*) FILTER (kind = 'bid' AND source = 'partner') AS partner_bids,
       count(DISTINCT lot_id) AS lots, count(DISTINCT session_id) AS bidding_sessions,
       partner_bids / nullif(bids, 0) AS partner_bid_share,
       partner_registered / nullif(clicks, 0) AS registrations_per_click
FROM facts FULL JOIN houses USING (program_id)
GROUP BY 1, 2, 3
