"""Structured Streaming jobs: ingest of finished files and live reports."""
