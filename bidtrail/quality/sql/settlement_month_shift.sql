SELECT strftime(ts, '%Y-%m') AS bid_month, month AS settlement_month,
       coalesce(user_source, 'uncertain') AS user_source, date_diff('month', ts, end_date)::INT AS months_shifted,
       count(*) AS bids, count(DISTINCT lot_id) AS lots, count(DISTINCT user_id) AS bidders
FROM attributed_bids WHERE ts IS NOT NULL GROUP BY ALL
