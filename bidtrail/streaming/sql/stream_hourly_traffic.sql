SELECT program_id, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'registration') AS registrations,
       count(*) FILTER (kind = 'bid') AS bids, count(*) FILTER (source = 'partner') AS partner_bids
FROM (
    SELECT 'bid' AS kind, program_id, ts, loaded_at, source FROM placed_bids
    UNION ALL SELECT 'click', program_id, ts, loaded_at, NULL FROM click_log
    UNION ALL SELECT category, program_id, ts, loaded_at, NULL FROM event_log
    WHERE category = 'registration' AND action = 'completed'
)
WHERE program_id IS NOT NULL AND loaded_at BETWEEN ts AND ts + INTERVAL 48 HOURS
GROUP BY ALL
