"""Structured Streaming jobs over landed tracker pages."""
