"""Read and write shapefile archives as Spark tables."""

from mapsheaf import runtime
from mapsheaf.model import GEOMETRY, MULTIPOINT, POINT, POLYGON, POLYLINE
from mapsheaf.sources.datasource import register
from mapsheaf.sources.layers import create_view, read_layer, refresh_view, write_layer
from mapsheaf.sources.publication import finish_interrupted, publishing

__all__ = [
    "GEOMETRY",
    "MULTIPOINT",
    "POINT",
    "POLYGON",
    "POLYLINE",
    "create_view",
    "finish_interrupted",
    "publishing",
    "read_layer",
    "refresh_view",
    "register",
    "write_layer",
]

runtime.prepare_worker()
