"""Column expressions: date parsing, period arithmetic, text rules and null handling."""
