"""Points on the map: limits, distances, projections and text forms."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan,
    atan2,
    coalesce,
    cos,
    cosh,
    degrees,
    format_string,
    least,
    lit,
    radians,
    regexp_extract,
    sin,
    sinh,
    sqrt,
    struct,
    transform,
    when,
)

# The area of the map, in degrees.
LON_LIMITS = (97.0, 106.0)
LAT_LIMITS = (5.0, 21.0)

WGS84 = 4326
WEB_MERCATOR = 3857

EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0

# The UTM grid: scale on a zone's central meridian, and the offsets that keep coordinates positive.
UTM_SCALE = 0.9996
UTM_FALSE_EASTING_M = 500_000.0
UTM_FALSE_NORTHING_SOUTH_M = 10_000_000.0


def to_cartesian_km(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """A point on the globe as kilometres from its centre along three axes."""
    lam, phi = radians(lon), radians(lat)
    ring = cos(phi) * MEAN_RADIUS_KM
    return ring * cos(lam), ring * sin(lam), sin(phi) * MEAN_RADIUS_KM


def great_circle_km(
    lon: Column, lat: Column, other_lon: Column, other_lat: Column
) -> Column:
    """The haversine distance."""
    along = sin(radians(other_lat - lat) / 2) ** 2
    across = (
        cos(radians(lat))
        * cos(radians(other_lat))
        * sin(radians(other_lon - lon) / 2) ** 2
    )
    return asin(sqrt(least(along + across, lit(1.0)))) * (2 * MEAN_RADIUS_KM)


def parse_srid(crs_name: Column) -> Column:
    """The EPSG code at the end of a coordinate system's name; GeoJSON without a name is in degrees."""
    code = regexp_extract(crs_name, r":([1-9]\d{3,4})\z", 1).try_cast("int")
    return when(crs_name.isNull() | crs_name.endswith("CRS84"), WGS84).otherwise(code)


def is_utm(srid: Column) -> Column:
    """Whether the code is one of the 60 northern or 60 southern UTM zones on WGS 84."""
    return srid.between(32601, 32660) | srid.between(32701, 32760)


def lon_lat(lon: Column, lat: Column) -> Column:
    return struct(lon.alias("lon"), lat.alias("lat"))


def from_web_mercator(x: Column, y: Column) -> Column:
    """A struct of ``lon`` and ``lat`` for a point given in Web Mercator metres."""
    return lon_lat(
        degrees(x / EQUATOR_RADIUS_M), degrees(atan(sinh(y / EQUATOR_RADIUS_M)))
    )


def from_utm(x: Column, y: Column, srid: Column) -> Column:
    """Longitude and latitude by Krüger's series to the third order: a millimetre within a zone."""
    n = FLATTENING / (2 - FLATTENING)
    radius = UTM_SCALE * EQUATOR_RADIUS_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    to_sphere = {
        2: n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        4: n**2 / 48 + n**3 / 15,
        6: 17 * n**3 / 480,
    }
    to_ellipsoid = {
        2: 2 * n - 2 * n**2 / 3 - 2 * n**3,
        4: 7 * n**2 / 3 - 8 * n**3 / 5,
        6: 56 * n**3 / 15,
    }

    north = (y - when(srid > 32700, UTM_FALSE_NORTHING_SOUTH_M).otherwise(0.0)) / radius
    east = (x - UTM_FALSE_EASTING_M) / radius
    xi = north - sum(c * sin(k * north) * cosh(k * east) for k, c in to_sphere.items())
    eta = east - sum(c * cos(k * north) * sinh(k * east) for k, c in to_sphere.items())
    central_meridian = srid % 100 * 6 - 183

    def on_ellipsoid(angles: Column) -> Column:
        conformal = asin(sin(angles["xi"]) / cosh(angles["eta"]))
        lat = conformal + sum(c * sin(k * conformal) for k, c in to_ellipsoid.items())
        lon = atan2(sinh(angles["eta"]), cos(angles["xi"]))
        return lon_lat(central_meridian + degrees(lon), degrees(lat))

    # As the argument of a lambda the two sums are computed once, not once for every use.
    return transform(array(struct(xi.alias("xi"), eta.alias("eta"))), on_ellipsoid)[0]


def is_finite_point(lon: Column, lat: Column) -> Column:
    """Whether both coordinates are finite; never null."""
    return coalesce((F.abs(lon) < math.inf) & (F.abs(lat) < math.inf), lit(False))


def geojson_point(lon: Column, lat: Column) -> Column:
    """A GeoJSON geometry; null unless both coordinates are finite."""
    return when(
        is_finite_point(lon, lat),
        struct(lit("Point").alias("type"), array(lon, lat).alias("coordinates")),
    )


def to_ewkt(lon: Column, lat: Column) -> Column:
    """As in ``SRID=4326;POINT(100.5 13.75)``; null unless both coordinates are finite."""
    return when(
        is_finite_point(lon, lat), format_string(f"SRID={WGS84};POINT(%s %s)", lon, lat)
    )


def from_ewkt(text: Column) -> tuple[Column, Column]:
    """Longitude and latitude of ``to_ewkt`` text; null for other shapes and coordinate systems."""
    pattern = rf"\ASRID={WGS84};POINT\((\S+) (\S+)\)\z"
    return regexp_extract(text, pattern, 1).try_cast("double"), regexp_extract(
        text, pattern, 2
    ).try_cast("double")
