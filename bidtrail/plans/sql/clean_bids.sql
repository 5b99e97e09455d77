WITH originals AS (
    SELECT DISTINCT ON (lot_id, amount) *
    FROM extract_tracked_bids
    ORDER BY ts, session_id NULLS FIRST, source NULLS FIRST, url NULLS FIRST, currency NULLS FIRST
)
SELECT program_id, merge_listings.house_id, house_name, is_client, lot_id, originals.url, category_name,
       amount, currency, source, session_id, ts
FROM originals LEFT JOIN merge_listings USING (lot_id) LEFT JOIN houses USING (program_id)
