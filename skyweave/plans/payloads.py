"""Jobs that analyze record payloads: spectrum samples and cutout bands."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.functions.payloads import (
    band_name_sql,
    is_valid_sample_sql,
    sorted_median_sql,
)
from skyweave.jobs import job
from skyweave.operators.unfolding import explode_samples
from skyweave.sources.tables import read_table


@job
def spectrum_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each spectrum into one row per sample, including invalid samples."""
    return explode_samples(read_table(spark, data_dir, "spec_records"), "row_id")


@job
def spectrum_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, median signal-to-noise ratio and wavelength range of each spectrum's valid samples."""
    flux, ivar, masked, wavelength = (
        f"get(spectrum_{name}, i)" for name in ("flux", "ivar", "mask", "lambda")
    )
    indices_sql = "transform(coalesce(spectrum_flux, array()), (value, i) -> i)"
    return (
        read_table(spark, data_dir, "spec_records")
        .selectExpr(
            "*",
            f"filter({indices_sql}, i -> {is_valid_sample_sql(flux, ivar, masked, wavelength)}) AS good",
        )
        .selectExpr(
            "row_id",
            "nvl(array_size(spectrum_flux), 0) AS n_samples",
            f"sort_array(transform(good, i -> {flux} * sqrt({ivar}))) AS snr",
            f"transform(good, i -> {wavelength}) AS wavelengths",
        )
        .selectExpr(
            "row_id",
            "n_samples",
            "array_size(snr) AS n_good",
            f"{sorted_median_sql('snr')} AS median_snr",
            "array_min(wavelengths) AS min_wavelength",
            "array_max(wavelengths) AS max_wavelength",
        )
    )


@job
def image_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cutout into one row per band and compute flux statistics over its valid pixels.

    Each image plane is aggregated within its row, so this takes a single scan and no shuffle.
    """
    pixels_sql = """flatten(transform(get(image_array, place), (line, y) -> coalesce(transform(line, (flux, x) ->
        named_struct('flux', flux, 'ivar', get(get(ivars, y), x), 'masked', get(get(masks, y), x))), array())))"""
    flux_stats_sql = f"""aggregate(
        filter(pixels, pixel -> {is_valid_sample_sql("pixel.flux", "pixel.ivar", "pixel.masked")}),
        named_struct('n', 0L, 'flux', 0D, 'peak', float(NULL), 'variance', 0D),
        (sums, pixel) -> named_struct('n', sums.n + 1, 'flux', sums.flux + pixel.flux,
            'peak', greatest(sums.peak, pixel.flux), 'variance', sums.variance + 1 / double(pixel.ivar)))"""
    return (
        read_table(spark, data_dir, "image_records")
        .selectExpr("*", "posexplode(image_band) AS (place, raw_name)")
        .selectExpr(
            "*", "get(image_ivar, place) AS ivars", "get(image_mask, place) AS masks"
        )
        .selectExpr("*", f"coalesce({pixels_sql}, array()) AS pixels")
        .selectExpr("*", f"{flux_stats_sql} AS light")
        .selectExpr(
            "row_id",
            "place + 1 AS band_no",
            f"{band_name_sql('raw_name')} AS band",
            "get(image_psf_fwhm, place) AS psf_fwhm",
            "get(image_scale, place) AS pixel_scale",
            "bigint(size(pixels)) AS n_pixels",
            "light.n AS n_good",
            "if(light.n > 0, light.flux, NULL) AS flux_sum",
            "light.peak AS peak",
            "if(light.n > 0, sqrt(light.variance), NULL) AS flux_err",
        )
    )
