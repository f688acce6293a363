"""Structured Streaming jobs that consume the payment topic."""
