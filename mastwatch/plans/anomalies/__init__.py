"""Anomaly and drift detection."""
