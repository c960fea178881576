"""Column expressions for row-level accounting rules."""
