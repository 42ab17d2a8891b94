"""Structured Streaming jobs: incremental feed ingestion and streaming silver cleaning."""
