"""Multi-stage jobs: the full run, the daily load, and maintenance of the bronze and silver layers.

Every job is idempotent: it can be interrupted at any point and rerun without losing or duplicating rows.
"""
