"""Structured Streaming jobs: the price feed and page ingest as streams."""
