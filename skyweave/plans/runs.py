"""End-to-end cross-match jobs: a single-cell trial, a resumable run, and the raw-to-matched pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from skyweave.functions.sky import is_valid_position, is_valid_position_sql
from skyweave.jobs import job, publishing_job
from skyweave.operators.crossmatch import (
    COORDINATE_COLUMNS,
    CrossMatch,
    check_match_count,
    merge_sides,
    same_cell_sql,
    with_payloads_by_cell,
    with_sides,
)
from skyweave.operators.heavy import arranged_with
from skyweave.operators.joins import union_all
from skyweave.operators.lookup import (
    COORDINATES,
    LOOKUP_FAILURE_REASON,
    lookup_coordinates,
    with_coordinates,
)
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, filter_to_nearby_tiles
from skyweave.operators.shaping import RECORD_SPECS
from skyweave.plans.inputs import SPEC_IMAGE, SPEC_IMAGE_TABLES
from skyweave.plans.matching import build_match_metadata
from skyweave.session import map_concurrently, run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.datasets import (
    is_published,
    open_dataset,
    publish_with_quarantine,
)
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize, scratch_scope
from skyweave.sources.tables import (
    RECORD_TABLES,
    read_catalog,
    read_records,
    read_table,
    require_files,
    table_paths,
    normalize_object_ids,
)

TRIAL_CELL = 1175


@job
def single_cell_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cell: int = TRIAL_CELL,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    expected_matches: int | None = None,
) -> DataFrame:
    """Copy the records whose ``file_cell`` equals ``cell`` and cross-match them as a trial run.

    Candidates in other cells are ignored, so the result may include pairs that a full run would drop.
    """
    input_paths = table_paths(data_dir, *SPEC_IMAGE_TABLES)
    output = JobOutput(spark, output_dir, "single_cell_match", input_paths, cell=cell)

    def copy_cell_records(survey: str) -> DataFrame:
        records_df = read_table(spark, data_dir, RECORD_TABLES[survey]).filter(
            col("file_cell") == cell
        )
        cell_df = records_df.withColumn("healpix", col("file_cell"))
        return normalize_object_ids(
            output.publish(survey, cell_df, partition_by=["healpix"]).drop("healpix")
        )

    def resolve_coordinates(survey: str) -> DataFrame:
        ids_df = cell_dfs[survey].select("row_id", "object_id")
        return materialize(
            with_coordinates(ids_df, read_catalog(spark, data_dir, survey))
        )

    cell_dfs = map_concurrently(spark, copy_cell_records, SPEC_IMAGE)
    match = CrossMatch(
        *map_concurrently(spark, resolve_coordinates, SPEC_IMAGE).values(),
        SPEC_IMAGE,
        radius_arcsec,
    )
    if expected_matches is not None:
        check_match_count(match.materialize().pairs.count(), expected_matches)
    return with_sides(match.pairs, cell_dfs).selectExpr(
        "spec_row_id",
        "image_row_id",
        "spec_object_id",
        "image_object_id",
        "sep_arcsec",
        "spec_z AS z",
        "image_i_cmodel_mag AS i_cmodel_mag",
    )


class CellBatchMatcher:
    """Cross-match two catalogs in batches of the left catalog's sky cells.

    Each batch's pairs and manifest rows are committed atomically. A cell is therefore never partially
    written, and a restart only needs to check the manifest.
    """

    def __init__(
        self, spec: DataFrame, image: DataFrame, path: str, radius_arcsec: float
    ) -> None:
        self.spec = spec.filter(is_valid_position()).select(*COORDINATE_COLUMNS)
        self.image = image.select(*COORDINATE_COLUMNS)
        self.radius_arcsec = radius_arcsec
        self.table = BatchFolders(spec.sparkSession, path, "healpix")

    def advance(self, max_cells: int) -> bool:
        """Process up to ``max_cells`` pending cells and return whether any remain."""
        pending_df = self.spec.select("healpix").distinct()
        if self.table.numbers():
            pending_df = pending_df.join(self.manifest(), "healpix", "left_anti")
        cells = [
            cell
            for (cell,) in pending_df.orderBy("healpix").limit(max_cells + 1).collect()
        ]
        if cells or not self.table.numbers():
            with scratch_scope(self.spec.sparkSession):
                self._finish(cells[:max_cells])
        return len(cells) > max_cells

    def manifest(self) -> DataFrame:
        """Return one row of match statistics per completed cell."""
        return self.table.read_beside("cells")

    def verify(self) -> None:
        """Raise ``RuntimeError`` if any cell's written pair count differs from the manifest."""
        written_df = self.table.read().selectExpr("healpix", "-1L AS n_kept")
        signed_counts_df = (
            self.manifest().select("healpix", "n_kept").unionByName(written_df)
        )
        mismatch = (
            signed_counts_df.groupBy("healpix")
            .agg(expr("sum(n_kept) AS n"))
            .filter("n <> 0")
            .first()
        )
        if mismatch:
            raise RuntimeError(
                f"the written pairs of cell {mismatch.healpix} do not match the manifest"
            )

    def _finish(self, cells: list[int]) -> None:
        spec_df = self.spec.filter(
            f"healpix IN ({', '.join(map(str, cells)) or 'NULL'})"
        )
        image_df = filter_to_nearby_tiles(self.image, spec_df, self.radius_arcsec)
        match = CrossMatch(
            spec_df, image_df, SPEC_IMAGE, self.radius_arcsec
        ).materialize()
        counts_df = match.per_cell().withColumnRenamed("n_partners", "n_images")
        self.table.add(match.catalog(), beside={"cells": counts_df})


@publishing_job
def crossmatch_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    cells_per_batch: int = 512,
    first_cells: int = 4,
) -> DataFrame:
    """Cross-match spectra and images in resumable batches of cells and return the manifest.

    The job deliberately stops after ``first_cells`` cells and restarts from its stored state. This checks
    that resuming from the output directory works before the bulk of the data is processed.
    """
    input_paths = table_paths(data_dir, "spec_catalog", "image_catalog")
    output = JobOutput(
        spark, output_dir, "crossmatch_resume", input_paths, radius_arcsec=radius_arcsec
    )
    spec_df, image_df = (read_catalog(spark, data_dir, survey) for survey in SPEC_IMAGE)
    has_pending_cells = CellBatchMatcher(
        spec_df, image_df, output.path("pairs"), radius_arcsec
    ).advance(first_cells)
    matcher = CellBatchMatcher(spec_df, image_df, output.path("pairs"), radius_arcsec)
    while has_pending_cells:
        has_pending_cells = matcher.advance(cells_per_batch)
    matcher.verify()
    return matcher.manifest()


@publishing_job
def raw_to_matched_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    expected_matches: int | None = None,
) -> DataFrame:
    """Normalize both surveys' records, resolve coordinates and cross-match; return record counts per stage.

    Publishes ``surveys``, ``rejects`` and ``quarantine`` for each survey, followed by ``pairs``, ``accounting``
    and ``merged``. A restart with the same output directory skips completed datasets.
    """
    input_paths = table_paths(data_dir, *SPEC_IMAGE_TABLES)
    output = JobOutput(
        spark,
        output_dir,
        "raw_to_matched_run",
        input_paths,
        radius_arcsec=radius_arcsec,
    )
    prepared = map_concurrently(
        spark,
        lambda survey: _prepare_survey(spark, data_dir, output, survey),
        SPEC_IMAGE,
    )
    survey_dfs = {
        survey: published_df for survey, (_, published_df) in prepared.items()
    }
    pairs_df = output.stage(
        "pairs",
        lambda: CrossMatch(
            *survey_dfs.values(), SPEC_IMAGE, radius_arcsec
        ).initial_pairs,
    )
    same_cell_pairs_df = pairs_df.filter(same_cell_sql(SPEC_IMAGE))
    if expected_matches is not None:
        check_match_count(same_cell_pairs_df.count(), expected_matches)
    stage_counts_df, _ = run_concurrently(
        spark,
        lambda: output.stage(
            "accounting",
            lambda: union_all(
                _count_records_by_stage(survey, *dfs, pairs_df)
                for survey, dfs in prepared.items()
            ),
        ),
        lambda: output.stage(
            "merged",
            lambda: merge_sides(
                with_payloads_by_cell(
                    same_cell_pairs_df, survey_dfs, cell="spec_healpix"
                ),
                survey_dfs,
                *("spec_row_id", "spec_object_id", "sep_arcsec"),
            ),
            partition_by=["healpix"],
            info=build_match_metadata(*SPEC_IMAGE),
            arranged=True,
        ),
    )
    return stage_counts_df


def _prepare_survey(
    spark: SparkSession, data_dir: str, output: JobOutput, survey: str
) -> tuple[DataFrame, DataFrame]:
    """Publish a survey and return its quarantine table (each reject's stage and reason) and valid records.

    Raw payloads are read once and shuffled once. Payloads of rejected records are written to ``rejects``.
    """
    records_df = require_files(
        read_records(spark, data_dir, survey), RECORD_TABLES[survey]
    )
    record_spec = RECORD_SPECS[survey]
    path = output.path(f"surveys/{survey}")
    rejects_path = output.path(f"rejects/{survey}")
    if not is_published(spark, path):
        coords_df = lookup_coordinates(
            records_df.select("row_id", "object_id"),
            read_catalog(spark, data_dir, survey),
        ).drop("object_id")
        normalized_df = arranged_with(
            records_df, materialize(coords_df), ["healpix"]
        ).selectExpr(
            *record_spec.columns,
            *COORDINATES,
            f"coalesce({record_spec.fault_sql}, {LOOKUP_FAILURE_REASON}, 'none') AS reason",
        )
        publish_with_quarantine(
            normalized_df,
            "reason",
            "none",
            path,
            rejects_path,
            ["healpix"],
            arranged=True,
        )

    def build_quarantine() -> DataFrame:
        stage_col = (
            when(col("reason").isin(*record_spec.rules), "shape")
            .otherwise("place")
            .alias("stage")
        )
        reasons_df = open_dataset(spark, rejects_path).select(
            "row_id", stage_col, "reason"
        )
        return (
            records_df.select("row_id", "object_id", "file_path")
            .join(reasons_df, "row_id")
            .hint("rebalance")
        )

    return output.stage(f"quarantine/{survey}", build_quarantine), open_dataset(
        spark, path
    )


def _count_records_by_stage(
    survey: str, quarantine_df: DataFrame, published_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    paired_df = pairs_df.groupBy(f"{survey}_row_id").agg(
        expr(f"any({same_cell_sql(SPEC_IMAGE)}) AS merged")
    )
    resolved_df = published_df.selectExpr("'placed' AS stage", "ra", "decl")
    return union_all(
        [quarantine_df.select("stage"), resolved_df, paired_df.select("merged")]
    ).selectExpr(
        f"'{survey}' AS survey",
        "count(stage) AS n_raw",
        "count_if(stage <> 'shape') AS n_shaped",
        "count_if(stage = 'placed') AS n_placed",
        f"count_if({is_valid_position_sql()}) AS n_usable",
        "count(merged) AS n_paired",
        "count_if(merged) AS n_merged",
    )
