"""Convert projected coordinates to WGS 84 longitude and latitude for coordinate systems common in .prj files.

Formulas follow Snyder, "Map Projections: A Working Manual" (1987), and for the transverse Mercator
Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011). Coordinates are represented as
complex numbers: x + iy, or longitude + i latitude.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

# The semi-major axis in metres and the flattening of the WGS 84 ellipsoid.
WGS_84_RADIUS = 6378137.0
WGS_84_FLATTENING = 1 / 298.257223563

_LATITUDE_ITERATIONS = 8


@dataclass(frozen=True)
class CoordinateSystem:
    """An ellipsoid and its projection (unprojected if ``method`` is None). Units are given in radians and metres."""

    radius: float
    flattening: float
    prime_meridian: float
    angle_unit: float
    to_wgs_84: tuple[float, ...] | None
    method: str | None = None
    parameters: Mapping[str, float] = field(default_factory=dict)
    false_origin: complex = 0j
    length_unit: float = 1.0

    @property
    def eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    def angle(self, name: str, default: float = 0.0) -> float:
        return (
            self.parameters[name] * self.angle_unit
            if name in self.parameters
            else default
        )

    def cone_latitudes(self) -> np.ndarray:
        """Return the latitudes of the origin and the two standard parallels."""
        origin = self.angle("latitude_of_origin")
        first_parallel = self.angle("standard_parallel_1", origin)
        return np.array(
            [origin, first_parallel, self.angle("standard_parallel_2", first_parallel)]
        )


def to_wgs84(points: np.ndarray, system: CoordinateSystem) -> np.ndarray:
    """Transform points from ``system`` to WGS 84. The datum shift is skipped if the system doesn't define one."""
    if system.method is None:
        radians = points * system.angle_unit
    else:
        scale = system.radius * system.parameters.get("scale_factor", 1.0)
        plane = (points * system.length_unit - system.false_origin) / scale
        radians = INVERSE_PROJECTIONS[system.method](plane, system) + system.angle(
            "central_meridian"
        )
    radians = radians + math.radians(system.prime_meridian)
    if system.to_wgs_84:
        radians = _shift_datum_to_wgs84(radians, system)
    longitude = np.degrees(radians.real)
    return longitude - 360 * np.rint(longitude / 360) + 1j * np.degrees(radians.imag)


def to_unit_square(degrees: np.ndarray) -> np.ndarray:
    """Project to Web Mercator, normalized to the unit square of zoom level 0 with y pointing south."""
    x = degrees.real / 360 + 0.5
    y = 0.5 - np.arcsinh(np.tan(np.radians(degrees.imag))) / (2 * math.pi)
    return x + 1j * np.clip(y, 0, 1)


def _shift_datum_to_wgs84(radians: np.ndarray, system: CoordinateSystem) -> np.ndarray:
    """Apply a seven-parameter Helmert transformation (position vector convention) to geocentric points at height 0."""
    e2 = system.eccentricity**2
    sin_lat = np.sin(radians.imag)
    normal_radius = system.radius / np.sqrt(1 - e2 * sin_lat**2)
    ecef_xy = normal_radius * np.cos(radians.imag) * np.exp(1j * radians.real)
    ecef = np.column_stack(
        (ecef_xy.real, ecef_xy.imag, normal_radius * (1 - e2) * sin_lat)
    )
    translation, rotation_arcsec, scale_ppm = np.split(
        np.array(system.to_wgs_84), [3, 6]
    )
    x, y, z = (
        translation
        + (1 + scale_ppm / 1e6)
        * (ecef + np.cross(np.radians(rotation_arcsec / 3600), ecef))
    ).T

    e2 = WGS_84_FLATTENING * (2 - WGS_84_FLATTENING)
    latitude = radians.imag
    for _ in range(_LATITUDE_ITERATIONS):
        sin_lat = np.sin(latitude)
        latitude = np.arctan2(
            z + e2 * sin_lat * WGS_84_RADIUS / np.sqrt(1 - e2 * sin_lat**2),
            np.hypot(x, y),
        )
    return np.arctan2(y, x) + 1j * latitude


def _inverse_transverse_mercator(
    plane: np.ndarray, system: CoordinateSystem
) -> np.ndarray:
    n = system.flattening / (2 - system.flattening)
    # Fourth-order Krüger series coefficients for the forward (alpha) and inverse (beta) projections.
    alpha = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    )
    beta = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )

    def sum_series(
        angle: np.ndarray | float, coefficients: tuple[float, ...]
    ) -> np.ndarray:
        return sum(
            coeff * np.sin(2 * order * angle)
            for order, coeff in enumerate(coefficients, start=1)
        )

    origin = math.atan(
        math.sinh(
            _isometric_latitude(system.angle("latitude_of_origin"), system.eccentricity)
        )
    )
    rectified = (
        (plane.imag + 1j * plane.real) * (1 + n) / (1 + n**2 / 4 + n**4 / 64)
        + origin
        + sum_series(origin, alpha)
    )
    spherical = rectified - sum_series(rectified, beta)
    longitude = np.arctan2(np.sinh(spherical.imag), np.cos(spherical.real))
    return _inverse_isometric(
        longitude + 1j * np.arctanh(np.sin(spherical.real) / np.cosh(spherical.imag)),
        system.eccentricity,
    )


def _inverse_conformal_conic(plane: np.ndarray, system: CoordinateSystem) -> np.ndarray:
    latitudes = system.cone_latitudes()
    psi0, psi1, psi2 = _isometric_latitude(latitudes, system.eccentricity)
    _, radius1, radius2 = _parallel_radius(latitudes, system.eccentricity)
    cone_constant = (
        math.sin(latitudes[1])
        if psi1 == psi2
        else math.log(radius1 / radius2) / (psi2 - psi1)
    )
    rho_equator = radius1 * math.exp(cone_constant * psi1) / cone_constant
    isometric = np.log(math.exp(-cone_constant * psi0) + 1j * plane / rho_equator) / (
        1j * cone_constant
    )
    return _inverse_isometric(isometric, system.eccentricity)


def _inverse_equal_area_conic(
    plane: np.ndarray, system: CoordinateSystem
) -> np.ndarray:
    e = system.eccentricity
    latitudes = system.cone_latitudes()

    def authalic_q(sin_lat: np.ndarray) -> np.ndarray:
        """Return the area between the equator and a parallel, divided by π times the radius squared."""
        return (1 - e**2) * (
            sin_lat / (1 - (e * sin_lat) ** 2)
            + (np.arctanh(e * sin_lat) / e if e else sin_lat)
        )

    q0, q1, q2 = authalic_q(np.sin(latitudes))
    _, radius1_sq, radius2_sq = _parallel_radius(latitudes, e) ** 2
    cone_constant = (
        math.sin(latitudes[1]) if q1 == q2 else (radius1_sq - radius2_sq) / (q2 - q1)
    )
    albers_c = radius1_sq + cone_constant * q1
    apex_offset = math.sqrt(albers_c - cone_constant * q0) + 1j * plane * cone_constant
    target_q = (albers_c - np.abs(apex_offset) ** 2) / cone_constant
    sin_lat = target_q / 2
    for _ in range(_LATITUDE_ITERATIONS):
        sin_lat = sin_lat + (target_q - authalic_q(sin_lat)) * (
            1 - (e * sin_lat) ** 2
        ) ** 2 / (2 * (1 - e**2))
    return np.angle(apex_offset) / cone_constant + 1j * np.arcsin(
        np.clip(sin_lat, -1, 1)
    )


def _inverse_mercator(plane: np.ndarray, system: CoordinateSystem) -> np.ndarray:
    true_scale = _parallel_radius(
        system.angle("standard_parallel_1"), system.eccentricity
    )
    return _inverse_isometric(plane / true_scale, system.eccentricity)


def _inverse_web_mercator(plane: np.ndarray, system: CoordinateSystem) -> np.ndarray:
    return _inverse_isometric(plane, 0.0)


def _inverse_isometric(isometric: np.ndarray, eccentricity: float) -> np.ndarray:
    """Convert isometric latitude to geodetic latitude, the final step of every inverse conformal projection."""
    sin_lat = np.tanh(isometric.imag)
    for _ in range(_LATITUDE_ITERATIONS):
        sin_lat = np.tanh(
            isometric.imag + eccentricity * np.arctanh(eccentricity * sin_lat)
        )
    return isometric.real + 1j * np.arcsin(sin_lat)


def _isometric_latitude(
    latitude: np.ndarray | float, eccentricity: float
) -> np.ndarray:
    return np.arcsinh(np.tan(latitude)) - eccentricity * np.arctanh(
        eccentricity * np.sin(latitude)
    )


def _parallel_radius(latitude: np.ndarray | float, eccentricity: float) -> np.ndarray:
    return np.cos(latitude) / np.sqrt(1 - (eccentricity * np.sin(latitude)) ** 2)


# Inverse projection functions, keyed by the lowercase projection name from the .prj file.
INVERSE_PROJECTIONS = {
    "transverse_mercator": _inverse_transverse_mercator,
    "gauss_kruger": _inverse_transverse_mercator,
    "lambert_conformal_conic": _inverse_conformal_conic,
    "lambert_conformal_conic_1sp": _inverse_conformal_conic,
    "lambert_conformal_conic_2sp": _inverse_conformal_conic,
    "albers": _inverse_equal_area_conic,
    "mercator": _inverse_mercator,
    "mercator_auxiliary_sphere": _inverse_web_mercator,
}
