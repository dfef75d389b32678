"""Readers for warehouse tables and vendor files."""
