"""Forecasts of user load and cell load."""
