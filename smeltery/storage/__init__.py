"""Parquet tables in the session catalog, published by staging new data and then swapping it in."""
