WITH sale AS (
    SELECT lot_id, winning_bid_id,
           (SELECT user_id FROM winner_refs r WHERE r.winner_ref = s.winner_ref) AS winner_id,
           amount AS hammer_price,
           coalesce((SELECT min(current_high_bid) FROM bid_audit h WHERE h.lot_id = s.lot_id), amount)
               AS opening_price,
           (amount::DECIMAL(28, 2) * premium_rate * 0.01)::DECIMAL(28, 6) AS buyers_premium,
           commission
    FROM won_lots s
    WHERE sale_id IN (SELECT max(sale_id) FROM won_lots GROUP BY lot_id)
)
SELECT auction.*, strftime(auction.end_date, '%Y-%m') AS month, lot.lot_id, name AS ledger_category,
       lot.end_date AS lot_end_date, sale.* EXCLUDE (lot_id)
FROM inventory lot
JOIN auctions auction USING (auction_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN sale USING (lot_id)
WHERE year(auction.end_date) = 2025
