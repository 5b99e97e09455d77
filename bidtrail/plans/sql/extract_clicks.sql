SELECT * EXCLUDE (loaded_at) FROM click_log WHERE program_id = '7001' AND year(ts) = 2025
