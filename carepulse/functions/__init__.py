"""Column expressions: exact rounding, category tests, labels and means."""
