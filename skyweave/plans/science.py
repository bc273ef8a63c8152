"""Science measurements on the matched dataset that require both a spectrum and a cutout per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyweave.functions.numeric import all_finite
from skyweave.jobs import job
from skyweave.operators.joins import lookup_join
from skyweave.operators.ranking import compute_exact_medians
from skyweave.operators.unfolding import GOOD_SAMPLE, explode_pixels, explode_samples
from skyweave.plans.inputs import load_matched_records
from skyweave.sources.schemas import IMAGE_BANDS, SPECTRUM_FILTERS
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_table

# The magnitude corresponding to a spectroscopic flux of 1.
FLUX_ZERO_POINT = 22.5


@job
def colour_redshift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of dust-corrected g - r colour in redshift bins of 0.1."""
    colour_sql = "(double(image_g_cmodel_mag) - image_a_g) - (double(image_r_cmodel_mag) - image_a_r)"
    return (
        load_matched_records(spark, data_dir)
        .filter("spec_zwarning = 0 AND spec_z BETWEEN 0 AND 10")
        .filter(
            all_finite(
                "image_g_cmodel_mag", "image_r_cmodel_mag", "image_a_g", "image_a_r"
            )
        )
        .groupBy(expr("int(floor(10 * spec_z)) AS z_bin"))
        .agg(
            expr("count(*) AS n_pairs"),
            expr(f"avg({colour_sql}) AS mean_colour"),
            expr(f"stddev_samp({colour_sql}) AS stddev_colour"),
        )
    )


@job
def flux_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset between spectroscopic and image magnitudes per programme and band.

    Returns the exact median of the differences and their median absolute deviation.
    """
    band_structs_sql = ", ".join(
        f"struct('{band}' AS band, get(spec_spectroflux, {band_index}) AS flux, image_{band}_cmodel_mag AS mag)"
        for band_index, band in enumerate(SPECTRUM_FILTERS)
        if band in IMAGE_BANDS
    )
    keys = ["programme", "band"]
    deltas_df = materialize(
        load_matched_records(spark, data_dir)
        .selectExpr("spec_programme AS programme", f"inline(array({band_structs_sql}))")
        .filter(all_finite("flux", "mag") & expr("flux > 0"))
        .selectExpr(*keys, f"{FLUX_ZERO_POINT}D - 2.5D * log10(flux) - mag AS delta")
    )
    medians_df = materialize(
        compute_exact_medians(deltas_df, keys, "delta").toDF(
            *keys, "n_pairs", "median_delta"
        )
    )
    deviations_df = lookup_join(deltas_df, medians_df, keys).selectExpr(
        *keys, "abs(delta - median_delta) AS deviation"
    )
    mad_df = compute_exact_medians(deviations_df, keys, "deviation").selectExpr(
        *keys, "median AS mad_delta"
    )
    return medians_df.join(mad_df, keys)


@job
def stacked_spectra(
    spark: SparkSession, data_dir: str, *, bin_angstrom: int = 50
) -> DataFrame:
    """Compute inverse-variance-weighted mean rest-frame spectra for point-like and extended sources."""
    morphology_df = (
        load_matched_records(spark, data_dir, ["image"])
        .filter("image_i_extendedness_value IN (0, 1)")
        .selectExpr(
            "spec_row_id AS row_id", "image_i_extendedness_value = 1 AS is_extended"
        )
    )
    spectra_df = read_table(spark, data_dir, "spec_records").filter(
        "zwarning = 0 AND z BETWEEN -0.01D AND 10"
    )
    return (
        explode_samples(
            spectra_df.join(materialize(morphology_df), "row_id"),
            "row_id",
            "z",
            "is_extended",
        )
        .filter(GOOD_SAMPLE)
        .groupBy(
            "is_extended",
            expr(f"floor(wavelength / (1 + z) / {bin_angstrom}) AS wave_bin"),
        )
        .agg(
            expr("count(*) AS n_samples"),
            expr("count(DISTINCT row_id) AS n_spectra"),
            expr("sum(double(flux) * ivar) / sum(ivar) AS mean_flux"),
        )
    )


@job
def stacked_cutouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-pixel mean cutout of each programme's targets, aligning cutouts on their centres."""
    pairs_df = load_matched_records(spark, data_dir, ["spec"])
    targets_df = pairs_df.selectExpr(
        "image_row_id AS row_id", "spec_programme AS programme"
    ).distinct()
    return (
        explode_pixels(
            read_table(spark, data_dir, "image_records").join(
                materialize(targets_df), "row_id"
            ),
            "programme",
        )
        .filter(all_finite("flux") & ~col("masked"))
        .groupBy("programme", "band_no", "dy", "dx")
        .agg(expr("count(*) AS n_pixels"), expr("avg(flux) AS mean_flux"))
    )
