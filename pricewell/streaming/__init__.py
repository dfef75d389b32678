"""Structured Streaming jobs over the vendor download feed."""
