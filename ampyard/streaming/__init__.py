"""Incrementally update tables from a stream of billing records."""
