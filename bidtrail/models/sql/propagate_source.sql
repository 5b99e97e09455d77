WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, session_id FROM match_bids WHERE user_id IS NOT NULL AND session_id IS NOT NULL
), nearest(user_id, seed_user_id, hops) USING KEY (user_id) AS (
    SELECT user_id, user_id, 0 FROM infer_user_source
    UNION ALL
    SELECT b.user_id, min(seed_user_id), min(hops) + 1
    FROM nearest JOIN links a USING (user_id) JOIN links b USING (session_id)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.nearest)
    GROUP BY b.user_id
)
SELECT DISTINCT links.user_id, inferred_source AS source, seed_user_id, hops
FROM links LEFT JOIN nearest USING (user_id) LEFT JOIN infer_user_source seed ON seed.user_id = seed_user_id
