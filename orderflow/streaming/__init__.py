"""Structured Streaming jobs over the sales message log."""
