"""Structured Streaming jobs over the listing capture stream."""
