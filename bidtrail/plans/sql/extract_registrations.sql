SELECT program_id, category, action, source, session_id, ts
FROM event_log
WHERE program_id = '7001' AND year(ts) = 2025 AND category = 'registration' AND action = 'completed'
