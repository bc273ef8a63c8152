"""Jobs that cross-match two surveys by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyweave.functions.payloads import image_flux_sum, spectrum_flux_sum
from skyweave.functions.sky import is_valid_position_sql
from skyweave.jobs import job, publishing_job
from skyweave.operators.crossmatch import (
    COORDINATE_COLUMNS,
    CrossMatch,
    check_match_count,
    merge_sides,
    same_cell_sql,
    with_payloads_by_cell,
)
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.neighbours import (
    MATCH_RADIUS_ARCSEC,
    find_nearest_bidirectional,
)
from skyweave.plans.inputs import (
    SPEC_IMAGE,
    SPEC_IMAGE_TABLES,
    match_record_coordinates,
    read_spec_and_image_positions,
)
from skyweave.session import run_concurrently
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    CATALOG_TABLES,
    read_catalog,
    read_records,
    table_paths,
)


def match_catalogs(
    spark: SparkSession, data_dir: str, left: str, right: str, radius_arcsec: float
) -> CrossMatch:
    """Read and cross-match the catalogs of two surveys."""
    catalogs = (read_catalog(spark, data_dir, survey) for survey in (left, right))
    return CrossMatch(*catalogs, (left, right), radius_arcsec)


@publishing_job
def crossmatch_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    left: str = "spec",
    right: str = "image",
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Match two surveys by position, report the totals, and write ``pairs`` partitioned by HEALPix cell."""
    input_paths = table_paths(data_dir, CATALOG_TABLES[left], CATALOG_TABLES[right])
    output = JobOutput(
        spark,
        output_dir,
        "crossmatch_catalog",
        input_paths,
        left=left,
        radius_arcsec=radius_arcsec,
    )
    match = match_catalogs(spark, data_dir, left, right, radius_arcsec).materialize()
    validated_cell = expr(
        f"if({same_cell_sql(match.names)}, healpix, raise_error('a pair spans two sky cells'))"
    )
    catalog = match.catalog(COORDINATE_COLUMNS).withColumn("healpix", validated_cell)
    pairs, totals = run_concurrently(
        spark,
        lambda: output.publish(
            "pairs",
            catalog,
            partition_by=["healpix"],
            info=build_match_metadata(left, right),
        ),
        lambda: match.totals().first(),
    )
    output.report(totals.asDict())
    return pairs


def build_match_metadata(left: str, right: str) -> dict[str, str]:
    """Build the metadata stored with a matched dataset."""
    return {"description": f"Rows of {left} with their nearest counterpart in {right}."}


@publishing_job
def crossmatch_merged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    expected_matches: int | None = None,
) -> DataFrame:
    """Publish the ``merged`` dataset with one row per spectrum-cutout pair, partitioned by HEALPix cell.

    The cutout's value takes precedence for shared columns. Returns a summary of each written row.
    """
    input_paths = table_paths(data_dir, *SPEC_IMAGE_TABLES)
    output = JobOutput(
        spark, output_dir, "crossmatch_merged", input_paths, radius_arcsec=radius_arcsec
    )
    pairs = materialize(match_record_coordinates(spark, data_dir, radius_arcsec))
    if expected_matches is not None:
        check_match_count(pairs.count(), expected_matches)
    records = {survey: read_records(spark, data_dir, survey) for survey in SPEC_IMAGE}
    merged = merge_matched_records(pairs, records)
    metadata = build_match_metadata(*SPEC_IMAGE)
    return summarize_merged_records(
        output.publish(
            "merged", merged, partition_by=["healpix"], info=metadata, arranged=True
        )
    )


def merge_matched_records(pairs: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Join raw spectra and cutouts via materialized pairs, using the cutout's coordinates and clustering by cell."""
    return merge_sides(
        with_payloads_by_cell(pairs, records),
        records,
        *(f"image_{name} AS {name}" for name in ("ra", "decl", "healpix")),
        "spec_row_id",
        "spec_object_id",
        "sep_arcsec",
    )


def summarize_merged_records(merged: DataFrame) -> DataFrame:
    """Select the ids, key measurements and payload flux sums from :func:`merge_matched_records` output."""
    return merged.select(
        "spec_row_id",
        col("row_id").alias("image_row_id"),
        "spec_object_id",
        "z",
        spectrum_flux_sum().alias("spectrum_flux_sum"),
        col("object_id").cast("string"),
        "healpix",
        "i_cmodel_mag",
        image_flux_sum().alias("image_flux_sum"),
    )


@job
def crossmatch_report(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "spec",
    right: str = "image",
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Return one row of totals: invalid positions, initial pairs, pairs dropped at cell boundaries and final pairs."""
    return match_catalogs(spark, data_dir, left, right, radius_arcsec).totals()


@job
def matches_per_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "spec",
    right: str = "ir",
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Return match statistics, including retained and dropped pairs, per HEALPix cell of the left survey."""
    return match_catalogs(spark, data_dir, left, right, radius_arcsec).per_cell()


@job
def crossmatch_all_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "spec",
    right: str = "ir",
    columns: Sequence[str] | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Return matched pairs with ``columns`` (default: all) from both surveys, prefixing only shared names."""
    return (
        match_catalogs(spark, data_dir, left, right, radius_arcsec)
        .catalog(columns)
        .drop("sep_arcsec")
    )


@job
def merge_clashing_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = "spec",
    right: str = "ir",
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Merge matched rows into one schema, using the right survey's type and value for conflicting columns."""
    return match_catalogs(spark, data_dir, left, right, radius_arcsec).merged()


@job
def crossmatch_outer(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return a full outer cross-match, with ``status`` giving the reason for each unmatched row.

    ``unusable``: invalid position. ``border``: the pair spans two cells. ``passed_over``: an image whose
    nearby spectra all have a different nearest image. ``alone``: no candidate within the radius.
    """
    spec, image = read_spec_and_image_positions(spark, data_dir, "healpix")
    nearest_pairs, reverse_pairs = find_nearest_bidirectional(
        spec, image, radius_arcsec, SPEC_IMAGE
    )
    same_cell = same_cell_sql(SPEC_IMAGE)
    fallback_status = f"if({is_valid_position_sql()}, 'alone', 'unusable')"
    spec_rows = spec.withColumnRenamed("row_id", "spec_row_id").join(
        nearest_pairs, "spec_row_id", "left"
    )
    image_flags = (
        nearest_pairs.selectExpr("image_row_id", f"{same_cell} AS kept")
        .unionByName(reverse_pairs.select("image_row_id"), allowMissingColumns=True)
        .groupBy("image_row_id")
        .agg(expr("max(kept) AS kept"), expr("true AS approached"))
    )
    image_rows = image.withColumnRenamed("row_id", "image_row_id").join(
        image_flags, "image_row_id", "left"
    )
    return union_all(
        [
            spec_rows.selectExpr(
                "spec_row_id",
                f"if({same_cell}, image_row_id, NULL) AS image_row_id",
                f"if({same_cell}, sep_arcsec, NULL) AS sep_arcsec",
                f"CASE WHEN {same_cell} THEN 'matched' WHEN NOT {same_cell} THEN 'border' ELSE {fallback_status} END AS status",
            ),
            image_rows.filter("kept IS NOT TRUE").selectExpr(
                "image_row_id",
                f"CASE WHEN NOT kept THEN 'border' WHEN approached THEN 'passed_over' ELSE {fallback_status} END AS status",
            ),
        ]
    )


@publishing_job
def crossmatch_parity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Reconcile two ways of building the merged dataset, returning one verdict per object pair.

    Route A matches the full catalogs and then fetches each object's first record. Route B resolves record
    coordinates and matches the records. All of A's rows for a pair therefore hold the two first records, so
    the routes are ``equal`` if and only if both find the pair and all of B's rows have that same content.
    """
    input_paths = table_paths(data_dir, *SPEC_IMAGE_TABLES)
    output = JobOutput(
        spark, output_dir, "crossmatch_parity", input_paths, radius_arcsec=radius_arcsec
    )
    catalog_pairs, record_pairs, *survey_conflicts = run_concurrently(
        spark,
        lambda: match_catalogs(spark, data_dir, *SPEC_IMAGE, radius_arcsec).pairs,
        lambda: match_record_coordinates(spark, data_dir, radius_arcsec),
        lambda: _find_conflicting_records(read_records(spark, data_dir, "spec")),
        lambda: _find_conflicting_records(read_records(spark, data_dir, "image")),
    )
    for survey, conflicts in zip(SPEC_IMAGE, survey_conflicts):
        join_key = f"{survey}_object_id"
        object_ids = (
            read_records(spark, data_dir, survey)
            .selectExpr(f"object_id AS {join_key}")
            .distinct()
        )
        catalog_pairs = lookup_join(catalog_pairs, object_ids, [join_key], "left_semi")
        conflict_flags = conflicts.selectExpr(
            f"row_id AS {survey}_row_id", f"true AS {survey}_unlike"
        )
        record_pairs = record_pairs.join(conflict_flags, f"{survey}_row_id", "left")
    pair_keys = ["spec_object_id", "image_object_id"]
    verdicts = (
        union_all(
            [
                catalog_pairs.selectExpr(*pair_keys, "true AS in_a"),
                record_pairs.selectExpr(
                    *pair_keys, "true AS in_b", "spec_unlike OR image_unlike AS unlike"
                ),
            ]
        )
        .groupBy(*pair_keys)
        .agg(
            expr("count(in_a) AS rows_a"),
            expr("count(in_b) AS rows_b"),
            expr(
                """CASE WHEN count(in_b) = 0 THEN 'only_a' WHEN count(in_a) = 0 THEN 'only_b'
                        WHEN any(unlike) THEN 'different' ELSE 'equal' END AS verdict"""
            ),
        )
    )
    verdicts = output.publish("verdicts", verdicts)
    count_exprs = (
        f"count_if(verdict = '{name}') AS {name}"
        for name in ("equal", "different", "only_a", "only_b")
    )
    output.report(verdicts.selectExpr(*count_exprs).first().asDict())
    return verdicts


def _find_conflicting_records(records: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each record whose content differs from its object's first record."""
    ids = records.select("row_id", "object_id")
    first_ids = ids.groupBy("object_id").agg(expr("min(row_id) AS first_id"))
    duplicates = materialize(
        lookup_join(ids, first_ids, ["object_id"])
        .filter("row_id <> first_id")
        .drop("object_id")
    )
    ids_to_compare = duplicates.select("row_id").union(
        duplicates.select("first_id").distinct()
    )
    contents = materialize(records.join(ids_to_compare, "row_id", "left_semi"))
    contents = contents.selectExpr("row_id", "struct(* EXCEPT (row_id)) AS content")
    return (
        duplicates.join(contents, "row_id")
        .join(contents.toDF("first_id", "first_content"), "first_id")
        .filter("content <> first_content")
        .select("row_id")
    )
