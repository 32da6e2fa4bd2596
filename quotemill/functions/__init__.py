"""Column expressions for string parsing, API response parsing, percent changes and report formatting."""
