SELECT user_source, bidders, bid, unique_underbidders, avg_bids_per_user, users_bid_more_than_one_lot
FROM funnel_wide
WHERE user_source <> 'Total' AND bid > 0
