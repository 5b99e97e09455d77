WITH lot_clicks AS (
    SELECT try_cast(regexp_extract(split_part(url, '?', 1), '[0-9]+$') AS BIGINT) AS lot_id, ts, dimension1
    FROM extract_clicks
)
SELECT b.lot_id, amount, b.ts, max(c.ts) AS click_ts,
       first(dimension1 ORDER BY c.ts DESC, dimension1 NULLS FIRST) AS placement,
       (epoch_us(b.ts) - epoch_us(click_ts)) // 1000000 AS lag_seconds, count(c.ts) AS earlier_clicks
FROM clean_bids b LEFT JOIN lot_clicks c ON c.lot_id = b.lot_id AND c.ts <= b.ts
WHERE source = 'partner' AND b.lot_id IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3
