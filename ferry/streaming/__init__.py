"""Structured Streaming jobs over folders where delivery files keep arriving."""
