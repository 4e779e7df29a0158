"""Column expressions for timestamps, exact monetary arithmetic, strict JSON and tie-breaking."""
