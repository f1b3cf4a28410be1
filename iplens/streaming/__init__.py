"""Streaming jobs: coverage, unknown IPs, location table, word counts, daily views, deduplication."""
