WITH ballots AS (
    SELECT DISTINCT ON (ledger_bid_id) user_id, ts, source
    FROM stream_bid_matching WHERE user_id IS NOT NULL AND source IS NOT NULL ORDER BY ts, source
)
SELECT user_id,
       count(*) FILTER (source = 'partner') AS partner_votes, count(*) FILTER (source = 'other') AS other_votes,
       first(source ORDER BY ts, source) AS first_source,
       ['other', first_source, 'partner'][2 + sign(partner_votes - other_votes)] AS inferred_source
FROM ballots GROUP BY user_id
