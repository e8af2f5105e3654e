"""Column expressions: text parsing and baseball predicates."""
