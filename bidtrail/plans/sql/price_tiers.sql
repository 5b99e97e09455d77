WITH prices AS (
    SELECT lot_id, max(coalesce(hammer_price, amount)) AS price FROM attributed_bids GROUP BY lot_id
), ranked AS (
    SELECT price, 100 * count(*) OVER (ORDER BY price) AS rank_percent, count(*) OVER () AS n
    FROM prices WHERE price IS NOT NULL
), bounded AS (
    SELECT *,
           (SELECT [min(price), min(price) FILTER (rank_percent >= 50 * n),
                    min(price) FILTER (rank_percent >= 80 * n), max(price)] FROM ranked) AS edge
    FROM prices
), tiered AS (
    SELECT *, if(price < edge[2], 1, if(price < edge[3], 2, 3)) AS tier FROM bounded
)
SELECT lot_id, price AS max_bid_price, ['Low', 'Mid', 'High'][tier] AS price_tier, tier AS tier_order,
       edge[tier] || ' - ' || edge[tier + 1] AS tier_range,
       ['Bottom 50%', '50% – 80%', 'Top 20%'][tier] AS percentile_range,
       edge[2] AS p50_threshold, edge[3] AS p80_threshold
FROM tiered
