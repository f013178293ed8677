"""Column expression helpers that take column names and use only built-in Spark functions."""
