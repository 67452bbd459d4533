"""Readers for the typed tables, the raw JSON responses and the CSV exports."""
