"""Clean raw extracts into typed, deduplicated sources and report data quality metrics for every fix."""
