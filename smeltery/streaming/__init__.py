"""Structured Streaming jobs that keep tables up to date and can be safely stopped at any time."""
