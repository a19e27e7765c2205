"""Continuous jobs over the stock log with Structured Streaming."""
