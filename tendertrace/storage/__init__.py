"""Storage for results: Parquet tables with atomic multi-table commits, and the graph persisted in them."""
