SELECT period AS month, * EXCLUDE (period) FROM period_funnels WHERE period <> 'report'
