-- Placed bids of all programs and times, with the amount and the lot id of the URL.
SELECT *,
       try_cast(regexp_extract(value, '^[\x09-\x0d ]*([+-]?[0-9]+)[\x09-\x0d ]*$', 1) AS BIGINT) AS amount,
       try_cast(regexp_extract(split_part(url, '?', 1), '[0-9]+$') AS BIGINT) AS url_id
FROM event_log
WHERE category = 'bid' AND action = 'placed' AND regexp_matches(value, '[^\x09-\x0d ]')
