"""Structured Streaming jobs: file ingest, login checks and request merging."""
