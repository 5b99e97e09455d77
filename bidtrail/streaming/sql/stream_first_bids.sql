SELECT DISTINCT ON (program_id, url_id, amount)
       program_id, url_id AS lot_id, amount, ts, session_id, source,
       count(*) OVER (PARTITION BY program_id, url_id, amount) AS copies
FROM placed_bids
WHERE program_id IS NOT NULL AND ts IS NOT NULL AND url_id IS NOT NULL AND amount IS NOT NULL
ORDER BY ts, session_id NULLS FIRST, source NULLS FIRST
