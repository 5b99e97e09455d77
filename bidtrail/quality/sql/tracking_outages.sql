WITH bad_days AS (
    SELECT bid_time::DATE AS day, count(*) AS entered,
           count(*) FILTER (EXISTS (FROM extract_tracked_bids t WHERE t.lot_id = b.lot_id AND t.amount = b.amount))
               AS covered
    FROM extract_ledger_bids b GROUP BY day HAVING covered < entered / 2
), marked AS (
    SELECT *, if(lag(day) OVER (ORDER BY day) = day - 1, NULL, day) AS opens FROM bad_days
), runs AS (
    SELECT *, max(opens) OVER (ORDER BY day) AS first_day FROM marked
)
SELECT first_day, max(day) AS last_day, count(*)::INT AS days,
       sum(entered)::BIGINT AS ledger_bids, sum(covered)::BIGINT AS covered_bids
FROM runs GROUP BY first_day
