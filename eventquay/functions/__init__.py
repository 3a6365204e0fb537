"""Column expressions: type conversions, JSON parsing, UTC dates, validation rules and measures."""
