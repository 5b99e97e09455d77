"""Source data quality checks and reconciliation between the tracker and the ledger."""
