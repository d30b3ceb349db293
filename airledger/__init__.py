"""Airledger: a PySpark store and analytics library for air-quality forecasts that are revised over time."""

__version__ = "0.1.0"
