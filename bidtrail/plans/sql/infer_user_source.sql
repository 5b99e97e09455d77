SELECT user_id,
       count(*) FILTER (source = 'partner') AS partner_votes,
       count(*) FILTER (source = 'other') AS other_votes,
       first(source ORDER BY ts NULLS FIRST, lot_id, amount NULLS FIRST, source) AS first_source,
       ['other', first_source, 'partner'][2 + sign(partner_votes - other_votes)] AS inferred_source
FROM fill_untracked_sales
WHERE user_id IS NOT NULL AND source IS NOT NULL
GROUP BY user_id
