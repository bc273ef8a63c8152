"""Low-cost approximate jobs for planning a full run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyweave.functions.healpix import INDEX_NSIDE
from skyweave.functions.numeric import double_sql
from skyweave.functions.sky import is_valid_position
from skyweave.jobs import job
from skyweave.operators.joins import union_all
from skyweave.operators.neighbours import (
    MATCH_RADIUS_ARCSEC,
    RadiusSearch,
    filter_to_nearby_tiles,
    nearest,
)
from skyweave.plans.coverage import read_catalog_cells
from skyweave.plans.inputs import SPEC_IMAGE, SURVEYS
from skyweave.session import run_concurrently
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_positions

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


@job
def approx_match_count(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Estimate how many spectra have a match in each of the other surveys, from a sample of the spectra.

    Sampling uses a hash of ``row_id``, so it is deterministic. At the default size the standard error
    is at most 0.36% of all spectra, and the sample is small enough for Spark to broadcast it instead
    of shuffling the other survey.
    """
    spec = read_positions(spark, data_dir, "spec").filter(is_valid_position())
    n_spec = spec.count()
    fraction = min(1.0, sample_rows / max(n_spec, 1))
    sample, *searches = run_concurrently(
        spark,
        lambda: materialize(
            spec.filter(
                f"abs(xxhash64(row_id) / {double_sql(2**63)}) <= {double_sql(fraction)}"
            )
        ),
        lambda: RadiusSearch(read_positions(spark, data_dir, "image"), radius_arcsec),
        lambda: RadiusSearch(read_positions(spark, data_dir, "ir"), radius_arcsec),
    )
    weight = double_sql(n_spec / max(sample.count(), 1))
    return union_all(
        search.nearest(sample).selectExpr(
            f"'{survey}' AS right_survey",
            f"{n_spec}L AS n_spec",
            f"bigint(rint(count(*) * {weight})) AS est_matches",
        )
        for survey, search in zip(("image", "ir"), searches)
    )


@job
def approx_match_prefilter(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Prefilter the image catalog to rows that might match a spectrum.

    There are no false negatives, and the false positive rate is under 1% for rows at least ten radii from
    every spectrum. The filter is applied at scan time.
    """
    image = read_positions(spark, data_dir, "image", "object_id").select(
        "row_id", "object_id", "ra", "decl"
    )
    spec = read_positions(spark, data_dir, "spec")
    return filter_to_nearby_tiles(
        image, spec, radius_arcsec, tile_arcsec=4 * radius_arcsec
    )


@job
def approx_separation_quantiles(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of match separation per programme."""
    spec = read_positions(spark, data_dir, "spec", "programme")
    return (
        nearest(
            spec, read_positions(spark, data_dir, "image"), radius_arcsec, SPEC_IMAGE
        )
        .groupBy(expr("spec_programme AS programme"))
        .agg(
            expr("count(*) AS n_pairs"),
            expr(
                "percentile_approx(sep_arcsec, array(0.5, 0.9, 0.99), 10000) AS quantiles"
            ),
        )
        .selectExpr(
            "programme",
            "n_pairs",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


@job
def approx_coverage(
    spark: SparkSession, data_dir: str, *, nside: int = INDEX_NSIDE
) -> DataFrame:
    """Estimate distinct object and occupied cell counts per survey, and for ``all`` by merging the HLL sketches."""
    sketches = (
        read_catalog_cells(spark, data_dir, nside)
        .groupBy("survey")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"hll_sketch_agg(xxhash64(survey, object_id), {_SKETCH_BITS}) AS objects"
            ),
            expr(f"hll_sketch_agg(cell, {_SKETCH_BITS}) AS cells"),
        )
    )
    all_surveys = spark.sql(f"SELECT explode(array{SURVEYS}) AS survey")
    return (
        union_all([sketches, all_surveys])
        .withColumn("survey", expr("explode(array(survey, 'all'))"))
        .groupBy("survey")
        .agg(
            expr("nvl(sum(n_rows), 0) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(objects)) AS est_objects"),
            expr("hll_sketch_estimate(hll_union_agg(cells)) AS est_cells"),
        )
    )
