SELECT 'clean_bids' AS table_name, count(*) AS row_count, count(DISTINCT lot_id) AS lot_count,
       sum(amount)::BIGINT AS amount_sum
FROM clean_bids
UNION ALL SELECT 'merge_listings', count(*), count(DISTINCT lot_id), NULL FROM merge_listings
UNION ALL SELECT 'normalize_amounts', count(*), count(DISTINCT lot_id), NULL FROM normalize_amounts
UNION ALL SELECT 'attach_bids', count(*), count(DISTINCT lot_id), sum(amount)::BIGINT FROM attach_bids
UNION ALL SELECT 'attributed_bids', count(*), count(DISTINCT lot_id), sum(amount)::BIGINT FROM attributed_bids
UNION ALL SELECT 'lot_outcomes', count(*), count(DISTINCT lot_id), sum(amount)::BIGINT FROM lot_outcomes
