"""Data quality rules: definition, inference, and validation before publishing."""
