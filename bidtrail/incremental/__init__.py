"""Update stored tables incrementally as new data arrives, without a full rebuild."""
