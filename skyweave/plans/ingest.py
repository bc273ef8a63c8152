"""Ingestion jobs that conform raw records to their survey's schema or enrich them with coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyweave.functions.payloads import image_flux_sum, spectrum_flux_sum
from skyweave.jobs import publishing_job
from skyweave.operators.heavy import arranged_with
from skyweave.operators.lookup import lookup_coordinates, get_unresolved_records
from skyweave.operators.shaping import RECORD_SPECS
from skyweave.sources.configs import DEFAULT_SPLIT, SurveyConfigs
from skyweave.sources.output import JobOutput
from skyweave.sources.schemas import IMAGE_MEASUREMENTS
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    CATALOG_TABLES,
    RECORD_TABLES,
    read_catalog,
    read_records,
    require_files,
    table_paths,
)


def ingest_survey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    survey: str,
    partition_columns: Sequence[str],
) -> DataFrame:
    """Validate a survey's records and publish the valid ones as ``dataset``.

    Invalid records are conformed to the same schema where possible and written to ``quarantine`` with a
    ``reason``. Their ``row_id`` and ``file_path`` identify the raw record.
    """
    input_paths = table_paths(data_dir, RECORD_TABLES[survey], "survey_configs")
    records = require_files(read_records(spark, data_dir, survey), input_paths[0])
    output = JobOutput(spark, output_dir, f"{survey}_ingest", input_paths)
    record_spec = RECORD_SPECS[survey]
    conformed = records.selectExpr(
        "file_path",
        *record_spec.columns,
        f"'{DEFAULT_SPLIT}' AS split",
        f"coalesce({record_spec.fault_sql}, 'none') AS reason",
    )
    documentation = SurveyConfigs.read(spark, data_dir).documentation(survey)
    dataset = output.sift(
        conformed,
        "reason",
        "none",
        partition_by=["split", *partition_columns],
        info=documentation,
    )
    return dataset.filter(f"split = '{DEFAULT_SPLIT}'").drop("split")


@publishing_job
def spectra_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw spectra into a dataset partitioned by programme and sky cell.

    Returns the written rows, with each spectrum summarized as ``n_samples`` and ``flux_sum``.
    """
    dataset = ingest_survey(
        spark, data_dir, output_dir, "spec", ["programme", "file_cell"]
    )
    scalar_columns = dataset.columns[dataset.columns.index("spectrum") + 1 :]
    return dataset.withColumn(
        "flux_sum", spectrum_flux_sum("spectrum.flux")
    ).selectExpr(
        "row_id",
        "object_id",
        # Spark writes empty strings to the default partition and reads them back as null.
        "coalesce(programme, '') AS programme",
        "file_cell",
        "array_size(spectrum.flux) AS n_samples",
        "flux_sum",
        *scalar_columns,
    )


@publishing_job
def images_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw five-band cutouts into a dataset partitioned by sky cell.

    Returns the written rows, with each image summarized by its bands, side length, total flux and masked pixel count.
    """
    dataset = ingest_survey(spark, data_dir, output_dir, "image", ["file_cell"])
    return dataset.withColumn("flux_sum", image_flux_sum("image.flux")).selectExpr(
        "row_id",
        "object_id",
        "file_cell",
        "array_join(image.band, ',') AS bands",
        "array_size(image.flux[0]) AS side",
        "flux_sum",
        "bigint(array_size(filter(flatten(flatten(image.mask)), bad -> bad))) AS masked_pixels",
        *IMAGE_MEASUREMENTS,
    )


def add_coordinates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    survey: str,
    strict: bool = False,
) -> DataFrame:
    """Join a survey's full records to their catalog coordinates and publish them partitioned by ``healpix``.

    Records with zero or multiple catalog rows go to ``quarantine`` with ``n_catalog_rows``. If ``strict``, any
    such record fails the job before anything is published. The lookup uses only ids, so the payload is shuffled
    once and joined on the unique ``row_id``, regardless of duplicate ``object_id`` values.
    """
    records = read_records(spark, data_dir, survey)
    catalog = read_catalog(spark, data_dir, survey)
    coordinates = materialize(
        lookup_coordinates(records.select("row_id", "object_id"), catalog).drop(
            "object_id"
        )
    )
    if strict and (n_unresolved := get_unresolved_records(coordinates).count()):
        raise ValueError(
            f"{n_unresolved} {survey} records lack exactly one catalog row"
        )
    input_paths = table_paths(data_dir, RECORD_TABLES[survey], CATALOG_TABLES[survey])
    output = JobOutput(spark, output_dir, f"{survey}_add_coordinates", input_paths)
    enriched = arranged_with(records, coordinates, ["healpix"])
    return output.sift(
        enriched, "n_catalog_rows", 1, partition_by=["healpix"], arranged=True
    )


@publishing_job
def spectra_add_coordinates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add coordinates and a sky cell to each spectrum and publish the survey; see :func:`add_coordinates`."""
    return add_coordinates(spark, data_dir, output_dir, "spec", strict).selectExpr(
        "row_id",
        "object_id",
        "programme",
        "ra",
        "decl",
        "healpix",
        "z",
        "array_size(spectrum_flux) AS n_samples",
    )


@publishing_job
def images_add_coordinates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add coordinates and a sky cell to each cutout and publish the survey; see :func:`add_coordinates`."""
    return add_coordinates(spark, data_dir, output_dir, "image", strict).select(
        "row_id",
        col("object_id").cast("string"),
        "ra",
        "decl",
        "healpix",
        "i_cmodel_mag",
        image_flux_sum().alias("flux_sum"),
    )
