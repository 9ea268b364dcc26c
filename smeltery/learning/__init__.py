"""Models trained on order data. Predictions use only data available before a cutoff."""
