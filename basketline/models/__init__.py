"""Deterministic models trained on the product catalog and price history."""
