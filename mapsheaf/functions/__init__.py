"""Geometry column expressions. They use only built-in Spark functions and run in the JVM."""

from mapsheaf.functions.geometry import (
    bbox_intersects,
    envelope,
    is_usable,
    point,
    simplified,
    vertex_count,
    vertices,
)
from mapsheaf.functions.measures import area, area_and_centroid, length
from mapsheaf.functions.text import plain_number, to_wkt

__all__ = [
    "area",
    "area_and_centroid",
    "bbox_intersects",
    "envelope",
    "is_usable",
    "length",
    "plain_number",
    "point",
    "simplified",
    "to_wkt",
    "vertex_count",
    "vertices",
]
