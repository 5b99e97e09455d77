-- An empty table comes out of its outer join as one row of nulls that is not a real one.
WITH stored(table_name, record) AS (
    SELECT 'houses', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM houses) r ON true) t
    UNION ALL SELECT 'extract_clicks', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_clicks) r ON true) t
    UNION ALL SELECT 'extract_registrations', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_registrations) r ON true) t
    UNION ALL SELECT 'extract_tracked_bids', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_tracked_bids) r ON true) t
    UNION ALL SELECT 'extract_listings', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_listings) r ON true) t
    UNION ALL SELECT 'extract_lot_results', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_lot_results) r ON true) t
    UNION ALL SELECT 'extract_ledger_bids', to_json(t)
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS is_real FROM extract_ledger_bids) r ON true) t
), cells AS (
    SELECT table_name, record ->> 'is_real' AS is_real,
           unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell
    FROM stored
)
SELECT table_name, column_name, count(is_real) AS row_count, count(is_real) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells WHERE column_name <> 'is_real' GROUP BY ALL
