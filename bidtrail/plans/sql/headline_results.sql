SELECT metric, metric_order,
       sum(if(user_source = if(metric = 'clicks', 'Total', 'partner'), value, 0))::BIGINT AS partner_value,
       sum(if(user_source = 'other', value, 0)) FILTER (metric <> 'clicks')::BIGINT AS other_value,
       sum(if(user_source = 'uncertain', value, 0)) FILTER (metric <> 'clicks')::BIGINT AS uncertain_value,
       sum(if(user_source = 'Total', value, 0))::BIGINT AS total_value
FROM (VALUES ('clicks', 1), ('registered', 2), ('bidders', 3), ('winners', 4), ('total_winning_value', 5))
    AS headlines(metric, metric_order)
LEFT JOIN source_funnel ON event_type = metric
GROUP BY ALL
