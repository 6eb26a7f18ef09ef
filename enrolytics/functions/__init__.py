"""Column expressions: date parsing and null-safe arithmetic."""
