"""Shopper, product and demand models, each evaluated on held-out data."""
