SELECT * EXCLUDE (period) FROM period_funnels WHERE period = 'report'
