"""Readers for observation datasets, incoming CSV files, GeoJSON snapshots and the centroid lookup."""
