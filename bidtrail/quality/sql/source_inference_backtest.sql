WITH histories AS (
    SELECT user_id, source,
           count(*) FILTER (source = 'partner') OVER rest AS p, count(*) FILTER (source = 'other') OVER rest AS o
    FROM fill_untracked_sales
    WHERE user_id IS NOT NULL AND source IN ('partner', 'other')
    WINDOW rest AS (PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT CASE WHEN p + o >= 10 THEN '10+' WHEN p + o >= 3 THEN '3-9' WHEN p + o >= 1 THEN '1-2' ELSE '0' END
           AS history_band,
       source AS actual_source,
       CASE WHEN p > o THEN 'partner' WHEN o > p THEN 'other' WHEN p > 0 THEN 'tie' ELSE 'none' END
           AS predicted_source,
       count(*) AS bids, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY history_band) AS band_share
FROM histories GROUP BY 1, 2, 3
