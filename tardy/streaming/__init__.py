"""Structured Streaming jobs: topic ingestion, live delays, joins and counts."""
