"""Column expressions and parameter types for timestamps and error metrics."""
