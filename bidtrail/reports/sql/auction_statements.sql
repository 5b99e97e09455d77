SELECT auction_id, l.month, count(*) AS lots, count(l.hammer_price) AS sold_lots, sold_lots / lots AS sell_through,
       coalesce(sum(l.hammer_price), 0)::BIGINT AS hammer_value,
       coalesce(sum(buyers_premium) FILTER (l.hammer_price IS NOT NULL), 0) AS buyers_premium,
       coalesce(sum(commission) FILTER (l.hammer_price IS NOT NULL), 0) AS commission,
       count(*) FILTER (has_partner = 1) AS partner_lots, count(*) FILTER (is_partner_win = 1) AS partner_wins,
       sum(if(is_partner_win = 1, l.hammer_price, 0))::BIGINT AS partner_value,
       coalesce(sum(uplift), 0)::BIGINT AS uplift
FROM normalize_amounts l LEFT JOIN price_uplift USING (lot_id)
GROUP BY 1, 2
