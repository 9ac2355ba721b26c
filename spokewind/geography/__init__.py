"""Geospatial jobs on station locations and proximity."""
