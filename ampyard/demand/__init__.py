"""Regressions of daily city demand on weather, traffic and weekday.

Spark aggregates the observations into sums of products, and only those are collected to the driver. City
fixed effects are absorbed rather than encoded as dummy columns, so the number of cities is unlimited.
"""
