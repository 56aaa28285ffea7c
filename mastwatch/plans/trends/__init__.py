"""KPI time series queries."""
