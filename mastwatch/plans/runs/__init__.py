"""Experiment tracking and model comparison queries."""
