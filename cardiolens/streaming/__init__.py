"""Structured Streaming jobs that land, parse, count and score survey records as they arrive."""
