"""Data quality tests and monitors for completeness, freshness and validity."""
