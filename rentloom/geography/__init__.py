"""Geospatial analysis of listings: postal areas, map tiles, distances, comparables, buildings and relistings."""
