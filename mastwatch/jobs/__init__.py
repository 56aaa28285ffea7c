"""Batch jobs: each takes DataFrames and an output location, and writes its results there."""
