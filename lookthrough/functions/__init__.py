"""Column expressions for shares, names and CSV lines."""
