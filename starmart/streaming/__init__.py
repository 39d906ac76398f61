"""Structured Streaming jobs over the landed raw store and stored result pages."""
