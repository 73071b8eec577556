"""Column expressions: parsing, typing, labels, rounding and formatting."""
