"""Column expressions of the rating rules."""
