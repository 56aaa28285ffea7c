"""Cleaning, monitoring, forecasting and anomaly detection for LTE cell measurements on Spark."""

__version__ = "0.1.0"
