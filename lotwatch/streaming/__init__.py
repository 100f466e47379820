"""Structured Streaming jobs: continuous ingestion and running crawl monitors."""
