"""Streaming versions of the staging, merge and report jobs. Late data is never dropped."""
