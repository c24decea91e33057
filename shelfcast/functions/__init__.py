"""Column expressions: null-safe arithmetic and accuracy metrics."""
