"""Column expressions for feed lines, host names, URLs, JSON and timestamps."""
