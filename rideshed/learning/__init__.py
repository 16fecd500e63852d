"""Spark ML models trained on solver results."""
