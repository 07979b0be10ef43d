"""Skew-tolerant DataFrame operations that are independent of the marketplace domain."""
