"""Great-circle distance calculations using a spherical Earth model."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

from pantrylens.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class EarthConstants:
    """Mean Earth radius and the mile used in reports (0.02% shorter than a statute mile)."""

    radius_metres: float = 6_371_008.8
    metres_per_mile: float = 1609

    def chord(self, miles: float) -> float:
        """Convert a great-circle distance in miles to a chord length on the unit sphere."""
        angle = min(miles * self.metres_per_mile / self.radius_metres, math.pi)
        return 2 * math.sin(angle / 2)


EARTH = EarthConstants()


def great_circle_metres(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
    earth: EarthConstants = EARTH,
) -> Column:
    """Return the haversine distance in metres.

    The result is symmetric, exactly 0 for identical points, and null if any coordinate is null.
    """
    sin_half_dlat = sin(radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = sin(radians(as_column(other_lon) - as_column(lon)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the value above 1, where asin returns NaN.
    half_angle = nanvl(asin(sqrt(haversine)), lit(math.pi / 2))
    return half_angle * (2 * earth.radius_metres)


def metres_to_miles(metres: ColumnOrName, earth: EarthConstants = EARTH) -> Column:
    """Convert metres to miles without rounding."""
    return as_column(metres) / earth.metres_per_mile


def great_circle_miles(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
    earth: EarthConstants = EARTH,
) -> Column:
    """Return :func:`great_circle_metres` converted to miles, without rounding."""
    return metres_to_miles(
        great_circle_metres(lat, lon, other_lat, other_lon, earth), earth
    )


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere.

    This representation has no discontinuity at the poles or the antimeridian.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    cos_lat = cos(lat_rad)
    return cos_lat * cos(lon_rad), cos_lat * sin(lon_rad), sin(lat_rad)
