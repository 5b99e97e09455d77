WITH marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY program_id, session_id ORDER BY ts) + INTERVAL 30 MINUTES, NULL, ts)
                  AS opens
    FROM event_log
    WHERE program_id IS NOT NULL AND session_id IS NOT NULL AND loaded_at BETWEEN ts AND ts + INTERVAL 48 HOURS
), visits AS (
    SELECT *, max(opens) OVER (PARTITION BY program_id, session_id ORDER BY ts) AS first_ts FROM marked
)
SELECT program_id, session_id, first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (category = 'bid' AND action = 'placed' AND regexp_matches(value, '[^\x09-\x0d ]')) AS bids,
       count(*) FILTER (category = 'registration' AND action = 'completed') AS registrations,
       first(source ORDER BY ts, source) FILTER (source IS NOT NULL) AS entry_source
FROM visits GROUP BY ALL
