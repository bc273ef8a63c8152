"""Survey sky coverage jobs, based on HEALPix cells computed from catalog positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from skyweave.functions.healpix import (
    INDEX_NSIDE,
    PARTITION_NSIDE,
    cell_area_sq_deg,
    parent_cell,
    max_search_radius_arcsec,
    with_cell,
    with_neighbours,
)
from skyweave.functions.sky import is_valid_position
from skyweave.jobs import job, publishing_job
from skyweave.operators.cells import (
    balanced_cells,
    margin_rows,
    pairs_by_cells,
    with_enclosing_cells,
)
from skyweave.operators.joins import union_all
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, nearest
from skyweave.plans.inputs import SPEC_IMAGE, SURVEYS, read_spec_and_image_positions
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_positions, table_paths


def read_catalog_cells(
    spark: SparkSession, data_dir: str, nside: int, surveys: Sequence[str] = SURVEYS
) -> DataFrame:
    """Read the ``survey``, ``object_id`` and ``cell`` of every catalog row with a valid position."""
    positions = union_all(
        read_positions(
            spark,
            data_dir,
            survey,
            f"'{survey}' AS survey",
            "string(object_id) AS object_id",
        )
        for survey in surveys
    )
    return with_cell(positions.filter(is_valid_position()), nside, "cell").select(
        "survey", "object_id", "cell"
    )


@job
def density_map(
    spark: SparkSession,
    data_dir: str,
    *,
    nsides: Sequence[int] = (PARTITION_NSIDE, 128, INDEX_NSIDE),
) -> DataFrame:
    """Compute the row count, object count and density per survey and occupied cell, at each resolution."""
    catalog_cells = read_catalog_cells(spark, data_dir, max(nsides))
    return (
        with_enclosing_cells(catalog_cells, "cell", max(nsides), nsides)
        .groupBy("survey", "nside", "cell")
        .agg(expr("count(*) AS n_rows"), expr("count(DISTINCT object_id) AS n_objects"))
        .withColumn("rows_per_sq_deg", col("n_rows") / cell_area_sq_deg(col("nside")))
    )


@job
def survey_overlap(
    spark: SparkSession, data_dir: str, *, nside: int = 128
) -> DataFrame:
    """Compute the shared sky area and row counts for each combination of surveys."""
    cell_counts = (
        read_catalog_cells(spark, data_dir, nside)
        .groupBy("cell")
        .agg(
            *(
                expr(f"count_if(survey = '{survey}') AS n_{survey}")
                for survey in SURVEYS
            )
        )
    )
    return cell_counts.groupBy(
        *(expr(f"n_{survey} > 0 AS has_{survey}") for survey in SURVEYS)
    ).agg(
        expr("count(*) AS n_cells"),
        (count("*") * cell_area_sq_deg(nside)).alias("area_sq_deg"),
        *(expr(f"sum(n_{survey}) AS n_{survey}") for survey in SURVEYS),
    )


@job
def cell_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    nsides: Sequence[int] = (PARTITION_NSIDE, INDEX_NSIDE),
) -> DataFrame:
    """For each cell with spectra, list the cells to search for images and their image counts."""
    finest_counts = materialize(
        read_catalog_cells(spark, data_dir, max(nsides), SPEC_IMAGE)
        .groupBy("cell")
        .agg(
            *(
                expr(f"count_if(survey = '{survey}') AS n_{survey}")
                for survey in SPEC_IMAGE
            )
        )
    )

    def get_neighbour_counts(nside: int) -> DataFrame:
        cell_counts = finest_counts.groupBy(
            parent_cell("cell", max(nsides), nside)
        ).sum("n_spec", "n_image")
        cell_counts = (
            cell_counts.toDF("cell", "n_spec", "n_image")
            if nside < max(nsides)
            else finest_counts
        )
        return (
            with_neighbours(
                cell_counts.filter("n_spec > 0").drop("n_image"),
                "cell",
                nside,
                "neighbour",
            )
            .join(
                cell_counts.selectExpr("cell AS neighbour", "n_image"),
                "neighbour",
                "left",
            )
            .selectExpr(
                f"{nside} AS nside",
                "cell",
                "neighbour",
                "n_spec",
                "nvl(n_image, 0) AS n_image",
            )
        )

    return union_all(map(get_neighbour_counts, nsides))


@publishing_job
def cell_margins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fine_nside: int = INDEX_NSIDE,
) -> DataFrame:
    """Write the image objects just outside each sky cell, so that per-cell matching misses no pairs."""
    output = JobOutput(
        spark,
        output_dir,
        "cell_margins",
        table_paths(data_dir, "image_catalog"),
        fine_nside=fine_nside,
    )
    image = read_positions(spark, data_dir, "image", "object_id")
    margins = output.publish(
        "margins",
        margin_rows(image, fine_nside=fine_nside),
        partition_by=["margin_cell"],
    )
    return margins.select(
        "row_id", "margin_cell", "object_id", "home_cell", "fine_cell"
    )


@job
def margin_match(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Match spectra to images per sky cell, including the cell's margin to keep cross-border pairs.

    ``from_margin`` flags the pairs that would be missed or mismatched without the margin.
    """
    if radius_arcsec > max_search_radius_arcsec(INDEX_NSIDE):
        raise ValueError(
            f"margins serve radii up to {max_search_radius_arcsec(INDEX_NSIDE):.3g} arcsec"
        )
    spec, image = read_spec_and_image_positions(spark, data_dir)
    margins = margin_rows(image).selectExpr(
        *image.columns, "margin_cell AS cell", "true AS from_margin"
    )
    with_margins = materialize(
        union_all([with_cell(image, PARTITION_NSIDE, "cell"), margins])
    )
    pairs = nearest(
        with_cell(spec, PARTITION_NSIDE, "cell"),
        with_margins,
        radius_arcsec,
        SPEC_IMAGE,
        same="cell",
    )
    return pairs.selectExpr(
        "spec_cell AS cell",
        "spec_row_id",
        "image_row_id",
        "sep_arcsec",
        "image_from_margin IS TRUE AS from_margin",
    )


@job
def healpix_match(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    nside: int = 32768,
) -> DataFrame:
    """Find all spectrum-image pairs within the radius by joining on HEALPix cells and their neighbours."""
    spec, image = (
        with_cell(df, nside, "healpix")
        for df in read_spec_and_image_positions(spark, data_dir)
    )
    pairs = pairs_by_cells(spec, image, radius_arcsec, SPEC_IMAGE, nside)
    return pairs.select(
        "spec_row_id", "image_row_id", "spec_healpix", "image_healpix", "sep_arcsec"
    )


@job
def adaptive_partitions(
    spark: SparkSession, data_dir: str, *, parts: int = 200
) -> DataFrame:
    """Compute balanced sky partitions for the image survey by splitting dense cells until they are small enough."""
    return balanced_cells(read_positions(spark, data_dir, "image"), parts)
