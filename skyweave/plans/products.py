"""Jobs that build training datasets by merging two published surveys or matching records to a target list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from skyweave.functions.payloads import (
    image_flux_sum,
    spectrum_flux_sum,
    with_column_vectors,
)
from skyweave.jobs import publishing_job
from skyweave.operators.adopting import with_row_addresses
from skyweave.operators.crossmatch import (
    COORDINATE_COLUMNS,
    CrossMatch,
    check_match_count,
    merge_sides,
    with_checked_ids,
    with_payloads_by_cell,
)
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, nearest_in_cones
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.plans.ingest import add_coordinates
from skyweave.plans.inputs import (
    SPEC_IMAGE,
    SPEC_IMAGE_TABLES,
    SURVEYS,
    read_full_records,
    read_record_coordinates,
)
from skyweave.plans.matching import build_match_metadata
from skyweave.session import map_concurrently
from skyweave.sources.datasets import open_dataset
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    CATALOG_TABLES,
    RECORD_TABLES,
    table_path,
    table_paths,
)


def merge_published(
    spark: SparkSession,
    surveys: Mapping[str, str],
    output_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    column_vectors: bool = False,
    expected_matches: int | None = None,
) -> DataFrame:
    """Merge two published surveys (``{name: path}``, left survey first) and write ``merged`` partitioned by cell.

    Requires ``object_id``, ``ra``, ``decl`` and ``healpix``; a missing ``row_id`` is derived from the source file and
    row index. Payloads are read only from cells and files that contain a match, and each is shuffled once.

    Each row has all columns of both records (the right side takes precedence on name conflicts), ``object_id`` cast
    to string, both row ids and ``sep_arcsec``.
    ``column_vectors`` reshapes spectrum arrays to N x 1. Nothing is published if the match count differs from
    ``expected_matches``, or if a fetched record's object id differs from the one in its pair. Returns the written rows.
    """
    names = tuple(surveys)
    if len(names) != 2:
        raise ValueError(f"a merge takes two surveys, got {len(names)}")
    settings = {
        "names": names,
        "radius_arcsec": radius_arcsec,
        "column_vectors": column_vectors,
    }
    output = JobOutput(
        spark, output_dir, "merge_published", list(surveys.values()), **settings
    )
    records = map_concurrently(
        spark,
        lambda name: with_row_addresses(open_dataset(spark, surveys[name])),
        names,
    )
    coordinates = map_concurrently(
        spark,
        lambda name: materialize(records[name].select(*COORDINATE_COLUMNS)),
        names,
    )
    match = CrossMatch(*coordinates.values(), names, radius_arcsec).materialize()
    totals = match.totals().first()
    output.report(totals.asDict())
    check_match_count(totals.n_final, expected_matches)

    def build_merged() -> DataFrame:
        row_id_columns = [f"{name}_row_id" for name in names]
        paired_id_exprs = (f"{name}_object_id AS {name}_paired_id" for name in names)
        pairs = match.pairs.selectExpr(
            *row_id_columns,
            *paired_id_exprs,
            "sep_arcsec",
            f"{names[0]}_healpix AS cell",
        )
        paired_records = with_payloads_by_cell(pairs, records, "cell")
        merged = merge_sides(
            with_checked_ids(paired_records, names),
            records,
            *row_id_columns,
            "sep_arcsec",
        )
        merged = merged.withColumn("object_id", col("object_id").cast("string"))
        return with_column_vectors(merged) if column_vectors else merged

    return output.stage(
        "merged",
        build_merged,
        partition_by=["healpix"],
        info=build_match_metadata(*names),
        arranged=True,
    )


@publishing_job
def merged_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    column_vectors: bool = True,
    expected_matches: int | None = None,
) -> DataFrame:
    """Publish spectra and cutouts with coordinates, then merge the two published surveys; see ``merge_published``.

    Returns a summary of each row in ``match/merged``, with each payload reduced to its flux sum.
    """
    output = JobOutput(
        spark, output_dir, "merged_dataset", table_paths(data_dir, *SPEC_IMAGE_TABLES)
    )
    map_concurrently(
        spark,
        lambda name: add_coordinates(spark, data_dir, output.path(name), name),
        SPEC_IMAGE,
    )
    survey_paths = {name: output.path(f"{name}/dataset") for name in SPEC_IMAGE}
    merged = merge_published(
        spark,
        survey_paths,
        output.path("match"),
        radius_arcsec,
        column_vectors,
        expected_matches,
    )
    return merged.select(
        *("spec_row_id", "image_row_id", "object_id", "file_path", "programme"),
        *("ra", "decl", "healpix", "z", "i_cmodel_mag"),
        concat(array_size("spectrum_flux"), lit("x1" if column_vectors else "")).alias(
            "spectrum_shape"
        ),
        spectrum_flux_sum(
            "flatten(spectrum_flux)" if column_vectors else "spectrum_flux"
        ).alias("spectrum_flux_sum"),
        image_flux_sum().alias("image_flux_sum"),
    )


def match_targets_to_records(
    targets: DataFrame,
    records: Mapping[str, DataFrame],
    coordinates: Mapping[str, DataFrame],
) -> DataFrame:
    """Left join targets to each survey's nearest record within ``radius_arcsec``, adding ``<survey>_sep_arcsec``.

    A null radius uses the default match radius; a non-finite or non-positive radius matches nothing. A large radius
    costs no more than a nearest-neighbour search. List the survey with the largest payloads last.
    """
    cones = targets.selectExpr("target_id AS row_id", "ra", "decl", "radius_arcsec")

    def find_nearest_matches(name: str) -> DataFrame:
        pairs = nearest_in_cones(cones, coordinates[name], ("target", "found"))
        position = struct(
            *(
                col(f"found_{column}").alias(column)
                for column in coordinates[name].columns
            )
        )
        survey_matches = pairs.select("target_row_id", position, "sep_arcsec")
        return materialize(
            survey_matches.toDF("target_id", f"_{name}", f"{name}_sep_arcsec")
        )

    result = targets
    matches = map_concurrently(targets.sparkSession, find_nearest_matches, records)
    for pairs in matches.values():
        result = result.join(pairs, "target_id", "left")
    for name, survey_records in records.items():
        candidates = (
            prune_and_prefilter(survey_records, matches[name].select(f"_{name}.row_id"))
            .select(struct("*").alias(name))
            .hint("merge")
        )
        # Salt the join key of unmatched targets to avoid skew: null keys would all go to one task.
        salted_key = when(isnull(f"_{name}"), xxhash64("target_id")).otherwise(
            xxhash64(f"_{name}.row_id")
        )
        join_condition = (salted_key == xxhash64(f"{name}.row_id")) & (
            col(f"_{name}.row_id") == col(f"{name}.row_id")
        )
        record = col(name)
        for column in coordinates[name].columns:
            record = (
                record
                if column in survey_records.columns
                else record.withField(column, col(f"_{name}.{column}"))
            )
        result = (
            result.join(candidates, join_condition, "left")
            .withColumn(name, record)
            .drop(f"_{name}")
        )
    return result


@publishing_job
def target_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets_path: str | None = None,
    surveys: Sequence[str] = SURVEYS,
) -> DataFrame:
    """Publish a ``dataset`` with each survey's full matching record for every target.

    ``targets_path`` is a table of ``target_id``, ``ra``, ``decl`` and ``radius_arcsec``, by default ``sky_targets``.
    Unmatched targets are retained. Returns a summary of each written row.
    """
    targets_path = targets_path or table_path(data_dir, "sky_targets")
    tables = [
        mapping[name]
        for mapping in (CATALOG_TABLES, RECORD_TABLES)
        for name in surveys
        if name in mapping
    ]
    output = JobOutput(
        spark,
        output_dir,
        "target_records",
        [targets_path, *table_paths(data_dir, *tables)],
    )

    def build_dataset() -> DataFrame:
        records = {
            name: read_full_records(spark, data_dir, name)
            for name in sorted(surveys, key="image".__eq__)
        }
        coordinates = map_concurrently(
            spark, lambda name: read_record_coordinates(spark, data_dir, name), surveys
        )
        return match_targets_to_records(
            spark.read.parquet(targets_path), records, coordinates
        )

    summary_exprs = {
        "spec": {
            "z": col("spec.z"),
            "flux_sum": spectrum_flux_sum("spec.spectrum_flux"),
        },
        "image": {
            "i_cmodel_mag": col("image.i_cmodel_mag"),
            "flux_sum": image_flux_sum("image.image_array"),
        },
        "ir": {"k_mag": col("ir.k_mag")},
    }
    columns = []
    for name in surveys:
        exprs = {
            "row_id": col(f"{name}.row_id"),
            "sep_arcsec": col(f"{name}_sep_arcsec"),
        } | summary_exprs[name]
        columns += [
            when(exprs["row_id"].isNotNull(), exprs[key]).alias(f"{name}_{key}")
            for key in exprs
        ]
    return output.stage("dataset", build_dataset).select("target_id", *columns)
