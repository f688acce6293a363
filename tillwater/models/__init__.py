"""Warehouse models, each defined as a lazy DataFrame over the raw table."""
