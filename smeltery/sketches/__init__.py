"""Sketch-based approximations for metrics that are monitored on every load."""
