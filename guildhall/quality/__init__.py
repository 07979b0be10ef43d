"""Data quality checks on the source extracts (pre-load) and the warehouse (post-load)."""
