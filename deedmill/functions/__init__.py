"""Column expressions for lenient parsing, month keys, deal filters and name normalization."""
