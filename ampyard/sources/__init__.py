"""Readers for source feeds and raw extracts, and writers for tables and documents."""
