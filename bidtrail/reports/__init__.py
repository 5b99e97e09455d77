"""Reports on revenue, bidders, conversion funnels and comparisons across auction houses."""
