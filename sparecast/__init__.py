"""Demand analytics and forecasting for aircraft spares, on Spark."""

__version__ = "0.1.0"
