WITH labelled AS (
    SELECT label, url_id, count(url_id) OVER (PARTITION BY label, url_id) AS uses
    FROM placed_bids
    WHERE program_id = '7001' AND ts >= '2024-12-01' AND ts < '2026-01-01' AND label IS NOT NULL
)
SELECT label, count(DISTINCT url_id) AS id_count, min(url_id) AS chosen_id, max(url_id) AS highest_id,
       first(url_id ORDER BY uses DESC, url_id) AS commonest_id,
       count(*) AS bids, count(*) - count(url_id) AS filled_bids
FROM labelled GROUP BY label HAVING id_count > 1
