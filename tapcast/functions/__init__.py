"""Column expressions for UTC date parts, strict text parsing and basic statistics."""
