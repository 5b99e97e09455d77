SELECT table_name, price_tier, count(*) AS row_count, count(DISTINCT lot_id) AS lot_count
FROM (
    SELECT 'price_tiers' AS table_name, price_tier, lot_id FROM price_tiers
    UNION ALL SELECT 'tiered_bids', price_tier, lot_id FROM tiered_bids
    UNION ALL SELECT 'tiered_outcomes', price_tier, lot_id FROM tiered_outcomes
    UNION ALL SELECT 'price_uplift', price_tier, lot_id FROM price_uplift
) GROUP BY ALL
UNION ALL SELECT 'source_funnel', NULL, count(*), NULL FROM source_funnel
