SELECT a.* EXCLUDE (lot_end_date), ledger_bid_id, user_id, bid_type, has_ledger_match, match_type
FROM attach_bids a JOIN match_bids m ON a.lot_id = m.lot_id AND a.amount IS NOT DISTINCT FROM m.amount
UNION ALL
SELECT * EXCLUDE (lot_end_date)
         REPLACE (hammer_price AS amount, true AS is_client, 'SEK' AS currency,
                  (SELECT house_id FROM houses WHERE program_id = '7001') AS house_id),
       winning_bid_id, winner_id, NULL, false, 'winning'
FROM attach_bids
WHERE url IS NULL
