"""Structured Streaming jobs: file-arrival ingest, mention matching and running reports."""
