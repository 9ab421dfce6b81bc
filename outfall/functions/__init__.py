"""Column expressions for string matching, key formatting and premises classification."""
