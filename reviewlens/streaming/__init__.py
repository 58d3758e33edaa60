"""Structured Streaming jobs over the review line feed."""
