"""Geospatial queries on readings, sites and map tiles."""
