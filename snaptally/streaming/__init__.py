"""Structured Streaming jobs over the feed as it arrives."""
