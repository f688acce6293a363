"""Batch jobs that modify stored tables: loads, builds, backfills and lake maintenance."""
