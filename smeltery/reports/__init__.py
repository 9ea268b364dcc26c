"""Exact business reports on sales, deliveries, customers and products."""
