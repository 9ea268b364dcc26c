"""Data sources: feeds, raw order files, external wholesale tables and synthetic test data."""
