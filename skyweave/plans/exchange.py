"""Jobs for surveys in external distribution formats: plain Parquet directories, named files and monthly deliveries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    struct,
)

from skyweave.functions.payloads import image_flux_sum, spectrum_flux_sum
from skyweave.jobs import job, publishing_job
from skyweave.operators.crossmatch import CrossMatch, with_payloads, with_sides
from skyweave.operators.deliveries import add_delivery, read_quarantine
from skyweave.operators.foreign import ForeignMatch
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.lookup import with_coordinates
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.plans.inputs import SPEC_IMAGE, SPEC_IMAGE_TABLES, read_record_coordinates
from skyweave.plans.matching import build_match_metadata
from skyweave.session import map_concurrently, run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.configs import DEFAULT_SPLIT, SurveyConfigs
from skyweave.sources.filed import FiledRecords
from skyweave.sources.layout import GROUP_SIZE
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    RECORD_TABLES,
    read_catalog,
    read_records,
    read_table,
    table_paths,
)

_SPLIT_KEYS = ["config", "split_name"]


@job
def foreign_survey_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    n_files: int | None = None,
) -> DataFrame:
    """Export spectra and cutouts as plain Parquet, then cross-match and load the exports; see ``ForeignMatch``.

    The pairs are also written to ``merged``, partitioned by ``healpix``. The report counts the files read and skipped
    when fetching payloads. Returns summary columns for each aligned pair.
    """
    input_paths = table_paths(data_dir, *SPEC_IMAGE_TABLES)
    output = JobOutput(
        spark,
        output_dir,
        "foreign_survey_load",
        input_paths,
        radius_arcsec=radius_arcsec,
    )
    n_files = n_files or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    map_concurrently(
        spark,
        lambda survey: output.stage(
            survey, lambda: _prepare_export(spark, data_dir, survey, n_files)
        ),
        SPEC_IMAGE,
    )
    match = ForeignMatch(
        spark, {survey: output.path(survey) for survey in SPEC_IMAGE}, radius_arcsec
    )
    output.stage(
        "merged",
        match.merged,
        partition_by=["healpix"],
        info=build_match_metadata(*SPEC_IMAGE),
        arranged=True,
    )
    output.report(match.file_counts())
    return match.aligned().rows.select(
        "spec_place",
        *(
            col(f"spec.{column}").alias(f"spec_{column}")
            for column in ("object_id", "z")
        ),
        spectrum_flux_sum("spec.spectrum_flux").alias("spec_flux_sum"),
        "image_place",
        *(
            col(f"image.{column}").alias(f"image_{column}")
            for column in ("object_id", "ra", "dec", "i_cmodel_mag")
        ),
        image_flux_sum("image.image_array").alias("image_flux_sum"),
        "healpix",
        col("image_sep_arcsec").alias("sep_arcsec"),
    )


def _prepare_export(
    spark: SparkSession, data_dir: str, survey: str, n_files: int
) -> DataFrame:
    """Format resolved records for external tools: sort by ``row_id``, drop it, and use ``dec`` and string ids."""
    records = read_table(spark, data_dir, RECORD_TABLES[survey]).withColumn(
        "object_id", expr("string(object_id)")
    )
    coordinates = read_record_coordinates(spark, data_dir, survey).selectExpr(
        "row_id", "ra", "decl AS dec", "healpix"
    )
    sorted_records = (
        records.join(coordinates, "row_id")
        .repartitionByRange(n_files, "row_id")
        .sortWithinPartitions("row_id")
    )
    return sorted_records.drop("row_id")


def match_selections(
    stores: Mapping[str, FiledRecords],
    catalogs: Mapping[str, DataFrame],
    selected: Mapping[str, DataFrame],
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Cross-match two surveys' ``selected`` files and return each full record as a struct named after its survey.

    Each selection needs ``file_path``; the left also needs ``config`` and ``split_name``. A pair is repeated for each
    split containing its left file. Left records are matched independently, so one search and one fetch cover all
    splits. The search reads only ids from the selected files, and payloads are read only from files with a match.
    """
    left, _ = surveys = tuple(stores)
    spark = selected[left].sparkSession

    def read_coordinates(survey: str) -> DataFrame:
        ids = materialize(
            stores[survey]
            .read(selected[survey])
            .select("row_id", "object_id", "file_path")
        )
        return materialize(with_coordinates(ids, catalogs[survey]))

    coordinates = map_concurrently(spark, read_coordinates, surveys)
    pairs = with_sides(
        CrossMatch(*coordinates.values(), surveys, radius_arcsec).pairs, coordinates
    )
    grouped_by_file = selected[left].groupBy(
        col("file_path").alias(f"{left}_file_path")
    )
    splits = grouped_by_file.agg(collect_list(struct(*_SPLIT_KEYS)).alias("splits"))
    pairs = lookup_join(pairs, splits, [f"{left}_file_path"])
    pairs = materialize(pairs.drop(*(f"{survey}_object_id" for survey in surveys)))

    def fetch_full_records(survey: str) -> DataFrame:
        records = stores[survey].read(
            pairs.selectExpr(f"{survey}_file_path AS file_path")
        )
        return records.select("row_id", struct("*").alias("record"))

    (splits_per_pair,) = pairs.selectExpr("nvl(avg(size(splits)), 1)").first()
    return with_payloads(
        pairs,
        map_concurrently(spark, fetch_full_records, surveys),
        copies=splits_per_pair,
    ).selectExpr(
        "inline(splits)",
        *(f"{survey}_record AS {survey}" for survey in surveys),
        *(f"{survey}_{axis}" for survey in surveys for axis in ("ra", "decl")),
        f"{left}_healpix AS healpix",
        "sep_arcsec",
    )


@publishing_job
def config_match_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec_config: str | None = None,
    spec_split: str | None = None,
    image_config: str | None = None,
    image_split: str = DEFAULT_SPLIT,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Write the ``matched`` records for the given configs and splits, and return statistics for each fetched file.

    By default, every spectra config and split is matched against the default image config. The raw records are first
    stored by source file in ``raw``, which also supports lookups of user-supplied ids through ``fetch_listed``.
    Splits that select no files are counted in the report and listed in ``splits_without_files``.
    """
    requested = {
        "spec": (spec_config, spec_split),
        "image": (image_config, image_split),
    }
    input_paths = table_paths(data_dir, "survey_configs", *SPEC_IMAGE_TABLES)
    output = JobOutput(
        spark,
        output_dir,
        "config_match_fetch",
        input_paths,
        radius_arcsec=radius_arcsec,
        **requested,
    )
    configs = SurveyConfigs.read(spark, data_dir)
    selected_configs = {
        survey: configs.only(survey, *requested[survey], default=survey == "image")
        for survey in SPEC_IMAGE
    }

    def write_raw_records(survey: str) -> FiledRecords:
        return FiledRecords.write(
            read_records(spark, data_dir, survey), output.path(f"raw/{survey}")
        )

    stores = map_concurrently(spark, write_raw_records, SPEC_IMAGE)
    selected_files = map_concurrently(
        spark,
        lambda survey: materialize(
            selected_configs[survey].label(stores[survey].files)
        ),
        SPEC_IMAGE,
    )
    catalogs = {survey: read_catalog(spark, data_dir, survey) for survey in SPEC_IMAGE}
    build_pairs = partial(
        match_selections, stores, catalogs, selected_files, radius_arcsec
    )
    # A split is far too large for a single task, so keep the join's partitioning when writing.
    matched = output.stage(
        "matched", build_pairs, partition_by=_SPLIT_KEYS, arranged=True
    )
    empty_splits_per_survey = (
        selected_configs[survey]
        .entries.select("survey", *_SPLIT_KEYS)
        .subtract(selected_files[survey].select("survey", *_SPLIT_KEYS))
        for survey in SPEC_IMAGE
    )
    fetched_files, empty_splits = run_concurrently(
        spark,
        lambda: output.publish("fetched_files", _summarize_fetched_files(matched)),
        lambda: output.publish(
            "splits_without_files", union_all(empty_splits_per_survey)
        ),
    )
    n_fetched = fetched_files.select("survey", "file_path").distinct().count()
    n_skipped = union_all(store.files for store in stores.values()).count() - n_fetched
    output.report(
        {
            "files_fetched": n_fetched,
            "files_skipped": n_skipped,
            "splits_without_files": empty_splits.count(),
        }
    )
    return fetched_files


def _summarize_fetched_files(matched: DataFrame) -> DataFrame:
    """Return the pair count, distinct record count and total flux of the distinct records per split and file."""
    flux_sums = {
        "spec": spectrum_flux_sum("spec.spectrum_flux"),
        "image": image_flux_sum("image.image_array"),
    }
    survey_structs = (
        struct(
            lit(survey).alias("survey"),
            f"{survey}.file_path",
            f"{survey}.row_id",
            flux.alias("flux"),
        )
        for survey, flux in flux_sums.items()
    )
    # Spark writes empty strings to the default partition and reads them back as null.
    exploded = matched.fillna("", _SPLIT_KEYS).select(
        *_SPLIT_KEYS, inline(array(*survey_structs))
    )
    file_keys = [*_SPLIT_KEYS, "survey", "file_path"]
    records = exploded.groupBy(*file_keys, "row_id").agg(
        expr("count(*) AS n_pairs"), expr("max(flux) AS flux")
    )
    return records.groupBy(*file_keys).agg(
        expr("sum(n_pairs) AS n_pairs"),
        expr("count(*) AS n_fetched"),
        expr("sum(flux) AS flux_sum"),
    )


@publishing_job
def survey_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group_size: int = GROUP_SIZE,
    last_month: str | None = None,
) -> DataFrame:
    """Append one delivery per upload month to the stored ``spec`` survey, oldest first; see ``add_delivery``.

    A file belongs to the UTC month of its first upload. A month is immutable once appended, so set ``last_month``
    (YYYY-MM) to the latest complete month, and rerun with the same output directory to append later ones. Records go
    to ``quarantine`` if their file is unlisted, they lack exactly one catalog row, or their object is already
    published. Returns summary columns for each stored row.
    """
    output = JobOutput(spark, output_dir, "survey_append", group_size=group_size)
    records = read_records(spark, data_dir, "spec")
    catalog = read_catalog(spark, data_dir, "spec")
    upload_date_sql = (
        "date_from_unix_date(int(floor(unix_seconds(min(modified_at)) / 86400)))"
    )
    uploads = (
        read_table(spark, data_dir, "repo_files")
        .groupBy("file_path")
        .agg(expr(f"left({upload_date_sql}, 7) AS month"))
    )
    file_months = materialize(
        records.select("file_path").distinct().join(uploads, "file_path", "left")
    )
    months_to_load = sorted(
        month
        for month in file_months.agg(collect_set("month")).first()[0]
        if month <= (last_month or month)
    )

    def filter_records_by_files(files: DataFrame) -> DataFrame:
        return prune_and_prefilter(records, files.select("file_path")).join(
            files, "file_path", "left_semi"
        )

    # If there are no uploads, append an empty delivery to initialize the survey's schema.
    for month in months_to_load or ["nothing"]:
        monthly_records = filter_records_by_files(
            file_months.filter(col("month") == month)
        )
        survey = add_delivery(
            output.path("spec"), month, monthly_records, catalog, group_size
        )
    unlisted = filter_records_by_files(file_months.filter("month IS NULL")).selectExpr(
        "row_id", "object_id", "'unlisted_file' AS reason"
    )
    quarantine = BatchFolders(
        spark, output.path("quarantine"), keys=["row_id", "reason"]
    )
    rejected = union_all([read_quarantine(spark, survey.root), unlisted])
    stored_records, *_ = run_concurrently(
        spark, survey.read, survey.check_index, lambda: quarantine.add_unseen(rejected)
    )
    return stored_records.select(
        *(
            "object_id",
            "row_id",
            "delivery",
            "ra",
            "decl",
            "healpix",
            "object_group_id",
        ),
        spectrum_flux_sum().alias("flux_sum"),
    )
