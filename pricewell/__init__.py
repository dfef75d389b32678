"""Spark-native daily market-data warehouse.

Normalises vendor price bars, lands them idempotently in batch or as a
stream, deduplicates and validates them, computes trailing metrics, runs an
audited data-quality gate and answers the dashboard's questions, all as
composable DataFrame functions that scale with the number of symbols.
"""

__version__ = "0.1.0"
