"""Explode spectra into one row per sample and cutouts into one row per pixel.

The arrays in a raw record may differ in length. The flux array determines the output rows, and values
missing from the other arrays are null.
"""

from pyspark.sql import DataFrame

from skyweave.functions.payloads import is_valid_sample_sql

GOOD_SAMPLE = is_valid_sample_sql("flux", "ivar", "masked", "wavelength")


def explode_samples(spectra: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per flux value, with the other arrays' elements at the same index and ``keep_cols``."""
    return spectra.selectExpr(
        "*", "posexplode(spectrum_flux) AS (place, flux)"
    ).selectExpr(
        *keep_cols,
        "place + 1 AS sample_no",
        "get(spectrum_lambda, place) AS wavelength",
        "flux",
        "get(spectrum_ivar, place) AS ivar",
        "get(spectrum_lsf_sigma, place) AS lsf_sigma",
        "get(spectrum_mask, place) AS masked",
    )


def explode_pixels(cutouts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per flux pixel, with its ``ivar``, its ``masked`` flag and ``keep_cols``.

    ``band_no`` is one-based; ``dy`` and ``dx`` are offsets from the middle of the plane and of the pixel row.
    """
    return (
        cutouts.selectExpr("*", "posexplode(image_array) AS (place, plane)")
        .selectExpr(
            "*",
            "get(image_ivar, place) AS plane_ivar",
            "get(image_mask, place) AS plane_mask",
        )
        .selectExpr("*", "size(plane) AS height")
        .selectExpr("*", "posexplode(plane) AS (y, line)")
        .selectExpr(
            "*",
            "get(plane_ivar, y) AS line_ivar",
            "get(plane_mask, y) AS line_mask",
            "size(line) AS width",
        )
        .selectExpr("*", "posexplode(line) AS (x, flux)")
        .selectExpr(
            *keep_cols,
            "place + 1 AS band_no",
            "int(y - height div 2) AS dy",
            "int(x - width div 2) AS dx",
            "flux",
            "get(line_ivar, x) AS ivar",
            "get(line_mask, x) AS masked",
        )
    )
