WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, session_id FROM match_bids WHERE user_id IS NOT NULL AND session_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM links a JOIN links b USING (session_id)
), reach(user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (user_id) WHERE origin < neighbour
), clusters AS (
    SELECT user_id, min(origin) AS cluster_id FROM reach GROUP BY user_id
)
SELECT DISTINCT user_id, cluster_id,
       count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS cluster_users,
       count(DISTINCT session_id) OVER (PARTITION BY cluster_id) AS cluster_sessions,
       count(*) OVER (PARTITION BY user_id) AS own_sessions
FROM links JOIN clusters USING (user_id)
