"""Output sinks: Parquet tables, GeoJSON snapshots and a spatial database."""
