"""Parse the WKT in a .prj file into a coordinate reference system (CRS). CRS and datum names are ignored."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import lru_cache
from typing import NamedTuple

from mapsheaf.kernels.projections import INVERSE_PROJECTIONS, CoordinateSystem

WGS_84 = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)

_TOKEN_PATTERN = re.compile(r'"((?:[^"]|"")*)"?|(\w+)\s*[\[(]|([\])])|([^\s,"\[\]()]+)')


class UnknownCRSError(ValueError):
    """Raised when a .prj is missing, incomplete, or describes an unsupported CRS."""


class _WktNode(NamedTuple):
    """A parsed ``KEYWORD[...]`` node with its quoted strings, unquoted values and child nodes."""

    keyword: str
    titles: list[str]
    values: list[str]
    children: list[_WktNode]

    def every(self, keyword: str) -> list[_WktNode]:
        return [child for child in self.children if child.keyword == keyword]

    def one(self, keyword: str) -> _WktNode:
        if not (matches := self.every(keyword)):
            raise UnknownCRSError(
                f"the .prj isn't complete: {self.keyword} has no {keyword}"
            )
        return matches[0]

    def numbers(self, min_count: int = 1) -> list[float]:
        try:
            numbers = [float(value) for value in self.values]
        except ValueError:
            numbers = []
        if len(numbers) < min_count:
            raise UnknownCRSError(
                f"the .prj isn't complete: {self.keyword} lacks a number"
            )
        return numbers


@lru_cache(maxsize=256)
def coordinate_system(
    text: str | None, local_grid: str | None = None
) -> CoordinateSystem:
    """Parse WKT into a CRS, or raise ``UnknownCRSError``. A local CRS uses ``local_grid`` but keeps its own unit."""
    root = _parse_wkt(text)
    if root.keyword == "GEOGCS":
        return _parse_geographic_crs(root)
    if root.keyword == "LOCAL_CS" and local_grid:
        return replace(
            coordinate_system(local_grid), length_unit=root.one("UNIT").numbers()[0]
        )
    if root.keyword != "PROJCS":
        raise UnknownCRSError(f"a {root.keyword} isn't tied to the earth")
    method = "".join(root.one("PROJECTION").titles[:1])
    if method.lower() not in INVERSE_PROJECTIONS:
        raise UnknownCRSError(f"the projection {method} isn't supported")
    params = {
        node.titles[0].lower(): node.numbers()[0]
        for node in root.every("PARAMETER")
        if node.titles
    }
    unit = root.one("UNIT").numbers()[0]
    false_origin = (
        complex(params.get("false_easting", 0.0), params.get("false_northing", 0.0))
        * unit
    )
    base_crs = _parse_geographic_crs(root.one("GEOGCS"))
    return replace(
        base_crs,
        method=method.lower(),
        parameters=params,
        false_origin=false_origin,
        length_unit=unit,
    )


def _parse_geographic_crs(node: _WktNode) -> CoordinateSystem:
    datum = node.one("DATUM")
    radius, inverse_flattening, *_ = datum.one("SPHEROID").numbers(2)
    return CoordinateSystem(
        radius=radius,
        flattening=1 / inverse_flattening if inverse_flattening else 0.0,
        prime_meridian=node.one("PRIMEM").numbers()[0],
        angle_unit=node.one("UNIT").numbers()[0],
        to_wgs_84=next(
            (
                (*shift.numbers(3), 0.0, 0.0, 0.0, 0.0)[:7]
                for shift in datum.every("TOWGS84")
            ),
            None,
        ),
    )


def _parse_wkt(text: str | None) -> _WktNode:
    if not (text or "").strip():
        raise UnknownCRSError(
            "there is no .prj" if text is None else "the .prj is empty"
        )
    stack = [_WktNode("", [], [], [])]
    for quoted, keyword, closing_bracket, unquoted in _TOKEN_PATTERN.findall(text):
        if keyword:
            stack.append(_WktNode(keyword.upper(), [], [], []))
            stack[-2].children.append(stack[-1])
        elif unquoted:
            stack[-1].values.append(unquoted)
        elif not closing_bracket:
            stack[-1].titles.append(quoted)
        elif len(stack) > 2:
            stack.pop()
        elif len(stack) == 2:
            return stack[1]
    raise UnknownCRSError("the .prj isn't complete")
