"""Source data ingestion: readers, landing jobs and the common staging schema."""
