"""Reusable Spark column expressions."""
