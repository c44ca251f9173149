"""Column expressions for numbers, times and units, using only built-in Spark functions."""
