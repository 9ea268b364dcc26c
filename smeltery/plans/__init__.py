"""Warehouse batch jobs: the bronze, silver and gold layers, their loads, and table maintenance."""
