"""Column expressions that implement the value-level cleaning rules."""
