"""Column expressions: exact rounding, money handling and per-claim features."""
