"""Geospatial jobs: nearest neighbours, cross-checks and grids."""
