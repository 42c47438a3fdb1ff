"""Flood risk analytics on Spark: from raw gauge readings to scored provinces, maps and alerts."""

__version__ = "0.1.0"
