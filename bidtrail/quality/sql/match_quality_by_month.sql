SELECT month, match_type, count(*) AS bids, count(*) - count(source) AS bids_without_source,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share,
       list(gap_seconds ORDER BY gap_seconds)[(50 * count(*) + 99) // 100] AS median_gap,
       list(gap_seconds ORDER BY gap_seconds)[(95 * count(*) + 99) // 100] AS p95_gap,
       max(gap_seconds) AS max_gap
FROM match_bids GROUP BY month, match_type
