"""Structured Streaming jobs that keep current tables and ratings up to date."""
