"""Ingestion of raw files and documents into cleaned readings."""
