"""Column expressions for safe casts, dates, column naming and string formatting."""
