SELECT program_id,
       coalesce(url_id, if(label IS NULL, NULL, min(url_id) OVER (PARTITION BY label))) AS lot_id,
       url, category, action, label, amount, currency, source, session_id, ts
FROM placed_bids
WHERE program_id = '7001' AND ts >= '2024-12-01' AND ts < '2026-01-01'
