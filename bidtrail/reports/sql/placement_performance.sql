WITH shown AS (
    SELECT nullif(lower(trim(dimension1, ' ')), '') AS place, count(*) AS clicks
    FROM extract_clicks WHERE month(ts) NOT IN (6, 7) GROUP BY place
)
SELECT place AS placement, clicks, count(click_ts) AS bids, quantile_disc(lag_seconds, 0.5) AS median_lag_seconds,
       bids / clicks AS bids_per_click
FROM shown
LEFT JOIN click_to_bid
    ON place IS NOT DISTINCT FROM nullif(lower(trim(placement, ' ')), '') AND month(click_ts) NOT IN (6, 7)
GROUP BY place, clicks
