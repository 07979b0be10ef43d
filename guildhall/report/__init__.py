"""Monthly customer report: metrics, constraints and incremental refresh."""
