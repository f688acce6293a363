"""Column expressions for row-level rules, shared by batch and streaming jobs."""
