"""Structured Streaming jobs: the request queue and the batch duplicate report."""
