"""Structured Streaming jobs that incrementally update ledgers, scores and monitoring tables."""
