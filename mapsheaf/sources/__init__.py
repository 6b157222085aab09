"""Readers and writers for shapefile sets, file tables, JSON, CSV, GeoJSON and stored tables."""
