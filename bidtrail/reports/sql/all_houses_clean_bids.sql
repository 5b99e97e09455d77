WITH located AS (
    SELECT *, split_part(url, '#', 1) AS page,
           regexp_replace(split_part(page, '?', 1), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path,
           regexp_extract_all(path, '[0-9]+') AS numbers,
           [p[5:] FOR p IN string_split(regexp_extract(page, '(?s)\?(.*)', 1), '&')
                  IF regexp_full_match(p, 'lot=[0-9]+')] AS parameters,
           try_cast(coalesce(numbers[-1], parameters[1]) AS BIGINT) AS own_id
    FROM placed_bids
    WHERE program_id IS NOT NULL AND ts >= '2024-12-01' AND ts < '2026-01-01'
), filled AS (
    SELECT *, coalesce(own_id, if(label IS NULL, NULL, min(own_id) OVER (PARTITION BY program_id, label))) AS lot_id
    FROM located
)
SELECT DISTINCT ON (program_id, lot_id, amount)
       program_id, lot_id, amount, house_name, is_client, currency, source, session_id, ts,
       count(*) OVER (PARTITION BY program_id, lot_id, amount) AS copies
FROM filled LEFT JOIN houses USING (program_id)
WHERE lot_id IS NOT NULL AND amount IS NOT NULL
ORDER BY ts, session_id NULLS FIRST, source NULLS FIRST, currency NULLS FIRST
