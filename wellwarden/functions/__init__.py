"""Column expressions for timestamps, numbers and reliability metrics."""
