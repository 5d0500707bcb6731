"""Replenishment forecasting on Spark: how much to deliver to each shop, and when."""

__version__ = "0.1.0"
