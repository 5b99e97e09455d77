SELECT program_id, regexp_replace(string_split(url, '?')[1], '[0-9]+', '{n}', 'g') AS url_shape,
       count(*) AS bids, count(url_id) AS bids_with_id, count(DISTINCT url_id) AS distinct_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY program_id) AS program_share
FROM placed_bids GROUP BY program_id, url_shape
