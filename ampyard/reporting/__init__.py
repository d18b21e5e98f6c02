"""Measures, report pages, the insights report and explorer data, all derived from the warehouse."""
