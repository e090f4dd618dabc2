"""Column expressions for text normalization, date and CSV cell parsing, and quantity arithmetic."""
