"""Spark analytics for a vehicle-charging network, from raw extracts to forecasts and site proposals."""

__version__ = "0.1.0"
