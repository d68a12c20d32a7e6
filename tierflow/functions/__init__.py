"""Column expressions: text cleaning, keys, number parsing and calendar labels."""
