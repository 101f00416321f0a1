"""Structured Streaming jobs over the order extracts and the courier feed."""
