"""Shared job inputs: records with resolved coordinates, their cross-match, and the three aligned surveys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.functions.payloads import with_flux_sum
from skyweave.operators.aligned import AlignedSurveys, match_all
from skyweave.operators.crossmatch import COORDINATE_COLUMNS, CrossMatch, with_sides
from skyweave.operators.lookup import with_coordinates
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.session import map_concurrently
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    RECORD_TABLES,
    read_catalog,
    read_positions,
    read_records,
)

SURVEYS = ("spec", "image", "ir")
SPEC_IMAGE = ("spec", "image")
SPEC_IMAGE_TABLES = ("spec_records", "image_records", "spec_catalog", "image_catalog")


def read_spec_and_image_positions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> list[DataFrame]:
    """Read positions and ``extra_columns`` from the spectra and image catalogs."""
    return [
        read_positions(spark, data_dir, survey, *extra_columns) for survey in SPEC_IMAGE
    ]


def read_full_records(spark: SparkSession, data_dir: str, survey: str) -> DataFrame:
    """Read a survey's raw records, or its catalog if it has no record table (e.g. the infrared survey)."""
    reader = read_records if survey in RECORD_TABLES else read_catalog
    return reader(spark, data_dir, survey)


def read_record_coordinates(
    spark: SparkSession, data_dir: str, survey: str
) -> DataFrame:
    """Return ids and coordinates for the :func:`read_full_records` rows whose coordinates can be resolved."""
    catalog = read_catalog(spark, data_dir, survey)
    if survey not in RECORD_TABLES:
        return catalog.select(*COORDINATE_COLUMNS)
    ids = read_records(spark, data_dir, survey).select("row_id", "object_id")
    return materialize(with_coordinates(ids, catalog))


def read_coordinates_by_survey(
    spark: SparkSession, data_dir: str, surveys: Sequence[str]
) -> dict[str, DataFrame]:
    """Run :func:`read_record_coordinates` concurrently for each survey."""
    return map_concurrently(
        spark, lambda survey: read_record_coordinates(spark, data_dir, survey), surveys
    )


def match_record_coordinates(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Cross-match spectra with cutouts, returning only ids and coordinates."""
    spectra, cutouts = read_coordinates_by_survey(spark, data_dir, SPEC_IMAGE).values()
    return CrossMatch(spectra, cutouts, SPEC_IMAGE, radius_arcsec).pairs


def load_matched_records(
    spark: SparkSession, data_dir: str, surveys: Sequence[str] = SPEC_IMAGE
) -> DataFrame:
    """Join the record columns of ``surveys`` to the :func:`match_record_coordinates` pairs as ``<survey>_<column>``."""
    records = {survey: read_records(spark, data_dir, survey) for survey in surveys}
    return with_sides(match_record_coordinates(spark, data_dir), records)


def load_aligned_surveys(
    spark: SparkSession,
    data_dir: str,
    surveys: Sequence[str] = SURVEYS,
    tolerance_arcsec: float = MATCH_RADIUS_ARCSEC,
    flux_sum_surveys: Sequence[str] = (),
) -> AlignedSurveys:
    """Load full records directly from the input tables and align them on the first survey.

    Spectra or cutouts in ``flux_sum_surveys`` also get a ``flux_sum`` column, so jobs that need only the total
    avoid shuffling payloads. It is computed for matched records only.
    """
    matches = match_all(
        read_coordinates_by_survey(spark, data_dir, surveys), tolerance_arcsec
    )
    matches = materialize(matches) if flux_sum_surveys else matches
    records = {survey: read_full_records(spark, data_dir, survey) for survey in surveys}
    for survey in flux_sum_surveys:
        records[survey] = with_flux_sum(
            prune_and_prefilter(
                records[survey], matches.selectExpr(f"{survey}_row_id AS row_id")
            )
        )
    return AlignedSurveys.from_columns(with_sides(matches, records), surveys)
