SELECT lot_id, user_id, user_source, hammer_price, end_date, month, category_name, session_id, source, currency,
       price_tier, tier_order, tier_range, max_bid_price, p50_threshold, p80_threshold
FROM attributed_bids JOIN price_tiers USING (lot_id)
