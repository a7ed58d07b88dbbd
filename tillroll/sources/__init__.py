"""Readers for ingested tables, raw CSV files and saved results."""
