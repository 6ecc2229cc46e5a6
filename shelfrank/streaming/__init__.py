"""Structured Streaming jobs over export files and shelf events."""
