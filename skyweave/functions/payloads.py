"""Expressions for the large payload columns of raw records: spectrum samples and image pixels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skyweave.functions.numeric import is_finite_sql, finite_sum
from skyweave.sources.schemas import SPECTRUM_FIELDS


def is_valid_sample_sql(
    flux: str, ivar: str, masked: str, wavelength: str | None = None
) -> str:
    """Check whether a sample or pixel is valid. Never true if any of its values is null."""
    positive_exprs = [ivar] if wavelength is None else [ivar, wavelength]
    conditions = [f"NOT {masked}", is_finite_sql(flux)]
    conditions += [f"{expr} > 0 AND {is_finite_sql(expr)}" for expr in positive_exprs]
    return f"({' AND '.join(conditions)})"


def band_name_sql(band_bytes: str) -> str:
    """Decode a binary band name to a string, or null if it is not valid UTF-8."""
    return f"try_validate_utf8(string({band_bytes}))"


def spectrum_flux_sum(flux: str = "spectrum_flux") -> Column:
    """Sum a spectrum's finite flux values, returning 0 if there are none."""
    return finite_sum(flux)


def image_flux_sum(planes: str = "image_array") -> Column:
    """Sum the finite pixels across all bands of a cutout, returning 0 if there are none."""
    return finite_sum(planes, depth=3)


def with_flux_sum(df: DataFrame) -> DataFrame:
    """Add ``flux_sum`` to raw spectra or cutouts. Return ``df`` unchanged if it has no payload column."""
    for payload_col, flux_sum_fn in (
        ("spectrum_flux", spectrum_flux_sum),
        ("image_array", image_flux_sum),
    ):
        if payload_col in df.columns:
            return df.withColumn("flux_sum", flux_sum_fn())
    return df


def as_column_vector(values: str) -> Column:
    """Reshape an array of N values to an N x 1 matrix, for models that expect a channel axis."""
    return F.expr(f"transform({values}, value -> array(value))")


def with_column_vectors(df: DataFrame) -> DataFrame:
    """Reshape any spectrum arrays to N x 1, both top-level columns and fields of the ``spectrum`` struct."""
    array_cols = {f"spectrum_{name}" for name in SPECTRUM_FIELDS}.intersection(
        df.columns
    )
    reshaped_cols = {name: as_column_vector(name) for name in array_cols}
    if "spectrum" in df.columns:
        fields = (
            as_column_vector(f"spectrum.`{name}`").alias(name)
            for name in SPECTRUM_FIELDS
        )
        reshaped_cols["spectrum"] = struct(*fields)
    return df.withColumns(reshaped_cols)


def sorted_median_sql(values: str) -> str:
    """Return the median of a sorted array, or null if empty. Even lengths average the two middle values."""
    lower, upper = (
        f"get({values}, int((size({values}) - {offset}) div 2))" for offset in (1, 0)
    )
    return f"({lower} + {upper}) / 2"
