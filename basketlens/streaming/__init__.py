"""Structured Streaming jobs: line-item ingest and incrementally maintained household trends."""
