"""A bronze, silver and gold warehouse for a shop's customers and orders, built on Spark."""
