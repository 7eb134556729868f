"""Structured Streaming jobs: incremental bronze ingestion from the page archive."""
