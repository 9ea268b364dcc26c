"""Operational reports on data quality issues in the feeds and warehouse tables."""
