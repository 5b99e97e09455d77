SELECT client_ip, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(back) AS window_start,
       count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest([0, 5]) AS back FROM click_log)
WHERE client_ip IS NOT NULL AND loaded_at BETWEEN ts AND ts + INTERVAL 48 HOURS
GROUP BY ALL HAVING clicks >= 30
