"""Column expressions: strict parsers, list tokens, measures and surrogate keys."""
