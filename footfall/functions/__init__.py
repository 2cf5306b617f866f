"""Column expressions for timestamps, windows, ids, pages and browsers."""
