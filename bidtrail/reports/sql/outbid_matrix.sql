WITH challenges AS (
    SELECT *, arg_max({amount: amount, ts: ts, user_id: user_id, source: user_source}, amount) OVER earlier AS leader
    FROM attributed_bids
    WHERE has_ledger_match
    WINDOW earlier AS (PARTITION BY lot_id ORDER BY ts, amount ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT coalesce(user_source, 'uncertain') AS challenger_source, coalesce(leader.source, 'uncertain') AS leader_source,
       count(*) AS outbids, count(*) FILTER (user_id = leader.user_id) AS self_outbids,
       sum(amount - leader.amount)::BIGINT AS total_raise,
       quantile_disc((epoch_us(ts) - epoch_us(leader.ts)) // 1000000, 0.5) AS median_seconds
FROM challenges WHERE amount > leader.amount GROUP BY ALL
