SELECT 'auction_no_end' AS rule, count(*) AS checked, count(*) FILTER (end_date IS NULL) AS failed FROM auctions
UNION ALL
SELECT 'lot_no_auction', count(*), count(*) FILTER (NOT EXISTS (FROM auctions a WHERE a.auction_id = l.auction_id))
FROM inventory l
UNION ALL
SELECT 'bid_no_lot', count(*), count(*) FILTER (NOT EXISTS (FROM inventory l WHERE l.lot_id = b.lot_id))
FROM entered_bids b
UNION ALL
SELECT 'bid_incomplete', count(*), count(*) FILTER (user_id IS NULL OR amount IS NULL OR bid_time IS NULL)
FROM entered_bids
UNION ALL
SELECT 'bid_after_close', count(*), count(*) FILTER (bid_time > end_date)
FROM entered_bids LEFT JOIN inventory USING (lot_id)
UNION ALL
SELECT 'sale_no_lot', count(*), count(*) FILTER (NOT EXISTS (FROM inventory l WHERE l.lot_id = s.lot_id))
FROM won_lots s
UNION ALL
SELECT 'sale_superseded', count(*),
       count(*) FILTER (EXISTS (FROM won_lots t WHERE t.lot_id = s.lot_id AND t.sale_id > s.sale_id))
FROM won_lots s
UNION ALL
SELECT 'sale_no_buyer', count(*), count(*) FILTER (user_id IS NULL)
FROM won_lots LEFT JOIN winner_refs USING (winner_ref)
UNION ALL
SELECT 'sale_unknown_bid', count(*), count(winning_bid_id) - count(ledger_bid_id)
FROM won_lots s LEFT JOIN entered_bids b ON ledger_bid_id = winning_bid_id AND b.lot_id = s.lot_id
UNION ALL
SELECT 'sale_above_bid', count(*), count(*) FILTER (s.amount > b.amount)
FROM won_lots s LEFT JOIN entered_bids b ON ledger_bid_id = winning_bid_id
