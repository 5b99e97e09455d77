WITH judged AS (
    SELECT * EXCLUDE (loaded_at),
           CASE WHEN program_id IS NULL OR program_id NOT IN (SELECT program_id FROM houses) THEN 'unknown_program'
                WHEN ts IS NULL THEN 'no_time'
                WHEN ts > loaded_at THEN 'future_time'
                WHEN category IS NULL OR action IS NULL THEN 'no_kind'
                WHEN category <> 'bid' OR action <> 'placed' THEN 'ok'
                WHEN value IS NULL OR value NOT IN (SELECT value FROM placed_bids) THEN 'blank_value'
                WHEN value NOT IN (SELECT value FROM placed_bids WHERE amount > 0) THEN 'bad_amount'
                ELSE 'ok' END AS verdict
    FROM event_log
)
SELECT program_id, verdict, count(*) AS row_count, count(*) - count(DISTINCT judged) AS repeated_rows
FROM judged GROUP BY program_id, verdict
