"""Structured Streaming jobs over a landing folder of deal files."""
