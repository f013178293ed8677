"""Input table schemas, and readers for files and databases."""
