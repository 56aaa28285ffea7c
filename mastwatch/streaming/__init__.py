"""Streaming jobs. All accept late data and resume after a restart without losing or duplicating rows."""
