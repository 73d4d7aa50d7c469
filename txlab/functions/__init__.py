"""Column expressions: lenient parsing of text fields and derived features."""
