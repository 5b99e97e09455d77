WITH sourced AS (
    SELECT f.* REPLACE (coalesce(source, inferred_source) AS source)
    FROM fill_untracked_sales f LEFT JOIN infer_user_source USING (user_id)
)
SELECT *, if(user_id IS NOT NULL AND first(source) OVER journey = 'partner', 'partner', source) AS user_source
FROM sourced
WINDOW journey AS (PARTITION BY lot_id, user_id ORDER BY ts NULLS FIRST, amount NULLS FIRST, source NULLS FIRST)
