SELECT * EXCLUDE (program_id, house_name)
FROM normalize_amounts LEFT JOIN clean_bids USING (lot_id)
WHERE coalesce(session_id, hammer_price) IS NOT NULL
