"""Structured Streaming jobs that ingest, transform, aggregate and score incoming ratings."""
