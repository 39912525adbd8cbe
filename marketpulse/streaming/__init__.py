"""Structured Streaming jobs: topic streams to upserted metric tables and dead letters."""
