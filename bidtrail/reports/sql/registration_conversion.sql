WITH signups AS (
    SELECT DISTINCT ON (session_id) * FROM extract_registrations
    WHERE session_id IS NOT NULL ORDER BY ts, source NULLS FIRST
), followed AS (
    SELECT *,
           (SELECT min(b.ts) FROM extract_tracked_bids b WHERE b.session_id = s.session_id AND b.ts >= s.ts) AS bid_at,
           EXISTS (FROM lot_outcomes w WHERE winning_sign = 'win' AND w.session_id = s.session_id AND w.ts >= s.ts)
               AS won
    FROM signups s
)
SELECT strftime(ts, '%Y-%m') AS month, coalesce(source, 'uncertain') AS source,
       count(*) AS registered_sessions, count(bid_at) AS bidding_sessions, count(*) FILTER (won) AS winning_sessions,
       quantile_disc((epoch_us(bid_at) - epoch_us(ts)) // 1000000, 0.5) AS median_seconds_to_bid
FROM followed GROUP BY ALL
