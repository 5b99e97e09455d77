SELECT DISTINCT ON (lot_id) * EXCLUDE (store)
FROM extract_listings
ORDER BY lot_id, created DESC, updated DESC NULLS LAST, listing_id DESC
