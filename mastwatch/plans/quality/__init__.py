"""Data quality checks for the KPI feed."""
