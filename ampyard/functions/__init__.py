"""Column expressions shared by the jobs: labels, dates, exact arithmetic, distances and p-values.

Each step in building a Column is a round trip to the JVM, so complex expressions are built once and cached.
"""
