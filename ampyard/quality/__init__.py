"""Declarative data quality checks for the raw sources and the warehouse."""
