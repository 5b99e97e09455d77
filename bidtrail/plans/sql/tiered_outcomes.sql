SELECT lot_id, user_id, user_source, hammer_price, end_date, month, category_name, session_id, source,
       winning_sign, amount, opening_price,
       price_tier, tier_order, tier_range, max_bid_price, p50_threshold, p80_threshold
FROM lot_outcomes JOIN price_tiers USING (lot_id)
