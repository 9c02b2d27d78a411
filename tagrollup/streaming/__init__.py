"""Structured Streaming jobs over feed files arriving in landing folders."""
