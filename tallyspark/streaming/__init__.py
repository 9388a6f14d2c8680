"""Structured Streaming jobs: feed enrichment, running country totals and CSV upload ingest."""
