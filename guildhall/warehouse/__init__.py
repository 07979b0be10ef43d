"""The star schema (three SCD Type 1 dimensions and the order fact) and the jobs maintaining it."""
