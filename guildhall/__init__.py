"""Guildhall: a Spark order warehouse and customer report for a handmade-goods marketplace."""
