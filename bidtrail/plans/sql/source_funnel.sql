WITH long AS (
    SELECT *,
           list_position(['clicks', 'total_items_with_bids', 'registered', 'bidders', 'bid',
                          'unique_underbidders', 'avg_bids_per_user', 'users_bid_more_than_one_lot', 'winners',
                          'total_winning_lots', 'total_winning_value', 'avg_winning_lots_per_user',
                          'buyers_premium', 'commission', 'total_commission', 'uplift'], event_type) AS event_order,
           max(value) FILTER (user_source = 'Total') OVER (PARTITION BY event_type) AS total_value,
           max(value) FILTER (event_type = 'clicks') OVER () AS all_clicks
    FROM (SELECT user_source, COLUMNS(* EXCLUDE (user_source))::DOUBLE FROM funnel_wide)
    UNPIVOT INCLUDE NULLS (value FOR event_type IN (COLUMNS(* EXCLUDE (user_source))))
)
SELECT event_type, user_source, event_order, value, total_value,
       if(user_source = 'partner' AND event_order IN (3, 4, 5, 9, 10, 11),
          round(10000 * value / nullif(total_value, 0)) / 10000, NULL) AS percentage_of_total,
       if(user_source = 'partner' AND event_order IN (3, 4, 9),
          round(10000 * value / nullif(all_clicks, 0)) / 10000, NULL) AS percentage_of_clicks
FROM long
