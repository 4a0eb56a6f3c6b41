"""Column expressions for settlement dates and arithmetic."""
