"""Geometry on the celestial sphere. Positions are in degrees, separations in arcseconds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyweave.functions.numeric import is_finite_sql

HALF_TURN_ARCSEC = 648_000
SKY_AREA_SQ_DEG = 41252.96125


def is_valid_position_sql(ra: str = "ra", decl: str = "decl") -> str:
    """Check whether a position is valid for matching: finite ra and decl within [-90, 90]."""
    return f"({is_finite_sql(ra)} AND {decl} >= -90 AND {decl} <= 90)"


def is_valid_position(ra: str = "ra", decl: str = "decl") -> Column:
    """Return :func:`is_valid_position_sql` as a Column. Supports predicate pushdown to the Parquet scan."""
    return F.expr(is_valid_position_sql(ra, decl))


def is_invalid_position(ra: str = "ra", decl: str = "decl") -> Column:
    """Return the null-safe negation of :func:`is_valid_position`. Null coordinates count as invalid."""
    return F.expr(f"{is_valid_position_sql(ra, decl)} IS NOT TRUE")


def wrapped_ra_sql(ra: str = "ra") -> str:
    """Wrap right ascension to [0, 360)."""
    return f"pmod(double({ra}), 360D)"


def cos_decl_sql(decl: str = "decl") -> str:
    """Return the cosine of the declination, in a form that is exactly zero at the poles."""
    return f"sin(radians(90D - abs({decl})))"


def unit_vector_sql(ra: str = "ra", decl: str = "decl") -> dict[str, str]:
    """Return the x, y and z components of a position on the unit sphere."""
    longitude = f"radians({wrapped_ra_sql(ra)})"
    return {
        "x": f"{cos_decl_sql(decl)} * cos({longitude})",
        "y": f"{cos_decl_sql(decl)} * sin({longitude})",
        "z": f"sin(radians({decl}))",
    }


def unit_vector(ra: str = "ra", decl: str = "decl") -> dict[str, Column]:
    """Return the unit vector columns ``ux``, ``uy`` and ``uz`` as a mapping for ``withColumns``."""
    return {
        f"u{axis}": F.expr(expr) for axis, expr in unit_vector_sql(ra, decl).items()
    }


def chord_length(arcsec: float) -> float:
    """Return the Euclidean distance between two unit vectors separated by ``arcsec``."""
    return 2 * math.sin(math.radians(min(arcsec, HALF_TURN_ARCSEC) / 7200))


def chord_length_sql(arcsec: str) -> str:
    """Return the SQL equivalent of :func:`chord_length` for an angle column."""
    return f"2 * sin(radians(least({arcsec}, {HALF_TURN_ARCSEC}D) / 7200))"


def squared_chord_to_arcsec_sql(squared_chord: str) -> str:
    """Convert a squared chord length to arcseconds. Unlike ``acos(dot)``, this is numerically stable near zero."""
    return f"7200 * degrees(asin(least(sqrt({squared_chord}) / 2, 1D)))"


def separation(ra1: str, decl1: str, ra2: str, decl2: str) -> Column:
    """Return the great-circle (haversine) separation of two positions, or null if either is invalid."""
    haversine = (
        f"pow(sin(radians(double({decl1}) - {decl2}) / 2), 2)"
        f" + {cos_decl_sql(decl1)} * {cos_decl_sql(decl2)}"
        f" * pow(sin(radians({ra_difference_sql(ra1, ra2)}) / 2), 2)"
    )
    angle = squared_chord_to_arcsec_sql(f"4 * ({haversine})")
    return F.expr(
        f"if({is_valid_position_sql(ra1, decl1)} AND {is_valid_position_sql(ra2, decl2)}, {angle}, NULL)"
    )


def ra_difference_sql(ra1: str, ra2: str) -> str:
    """Return ``ra1 - ra2`` wrapped to [-180, 180)."""
    difference = f"({ra1} % 360D - {ra2} % 360D)"
    return f"({difference} - 360 * floor(({difference} + 180) / 360))"


def plain_midpoint(ra1: str, decl1: str, ra2: str, decl2: str) -> dict[str, Column]:
    """Return the arithmetic mean of the stored coordinates. A pair that straddles ra 0 averages to about ra 180."""
    return {
        "ra": F.expr(f"(double({ra1}) + {ra2}) / 2"),
        "decl": F.expr(f"(double({decl1}) + {decl2}) / 2"),
    }


def spherical_midpoint(ra1: str, decl1: str, ra2: str, decl2: str) -> dict[str, Column]:
    """Return the great-circle midpoint, which is correct across the ra 0 wraparound and at the poles."""
    vector1 = unit_vector_sql(ra1, decl1)
    vector2 = unit_vector_sql(ra2, decl2)
    x, y, z = (f"{vector1[axis]} + {vector2[axis]}" for axis in "xyz")
    return {
        "ra": F.expr(wrapped_ra_sql(f"degrees(atan2({y}, {x}))")),
        "decl": F.expr(f"degrees(atan2({z}, hypot({x}, {y})))"),
    }
