"""Storage layer: keyed Parquet tables, the three tables backing the reports, and their maintenance jobs."""
