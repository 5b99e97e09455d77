WITH activity AS (
    SELECT user_id, coalesce(inferred_source, 'uncertain') AS usual_source,
           min(month) OVER bidder AS cohort_month,
           date_diff('month', min(end_date) OVER bidder, end_date)::INT AS months_since
    FROM attributed_bids LEFT JOIN infer_user_source USING (user_id)
    WHERE user_id IS NOT NULL
    WINDOW bidder AS (PARTITION BY user_id)
)
SELECT DISTINCT usual_source, cohort_month, months_since,
       count(DISTINCT user_id) OVER (PARTITION BY usual_source, cohort_month, months_since) AS active_users,
       count(DISTINCT user_id) OVER (PARTITION BY usual_source, cohort_month) AS cohort_users,
       active_users / cohort_users AS retention
FROM activity
