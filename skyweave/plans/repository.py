"""Jobs that look up configs, files, partitions and individual objects in the data repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from skyweave.functions.paths import (
    extract_partition_value,
    has_folder,
    matches_any,
    top_folder,
)
from skyweave.functions.payloads import with_flux_sum
from skyweave.jobs import job, publishing_job
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.loader import with_counterparts
from skyweave.operators.lookup import fetch_requested_records, explode_requested_ids
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.session import map_concurrently, run_concurrently
from skyweave.sources.configs import (
    DOCUMENTATION,
    SPLIT,
    SurveyConfigs,
    first_stated_sql,
)
from skyweave.sources.layout import INDEX_FOLDER
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    RECORD_TABLES,
    read_positions,
    read_records,
    read_table,
    table_paths,
)

_MAX_NAMES_IN_REPORT = 100


def get_latest_files(listing: DataFrame) -> DataFrame:
    """Return the latest entry and the upload count for each path, breaking ties by largest size."""
    uploads = listing.groupBy("file_path", "modified_at").agg(
        expr("max(size_bytes) AS size_bytes")
    )
    return uploads.groupBy("file_path").agg(
        expr("max_by(size_bytes, modified_at) AS size_bytes"),
        expr("max(modified_at) AS modified_at"),
        expr("count(*) AS n_uploads"),
    )


@job
def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the repository's current files with their survey, partition values and kind."""
    path_ends_with = col("file_path").endswith
    cell = extract_partition_value("file_path", "healpix")
    kind = (
        when(
            has_folder("file_path", INDEX_FOLDER) & path_ends_with(".parquet"), "index"
        )
        .when(
            cell.isNotNull() & (path_ends_with(".hdf5") | path_ends_with(".parquet")),
            "data",
        )
        .otherwise("other")
    )
    return get_latest_files(read_table(spark, data_dir, "repo_files")).select(
        "file_path",
        top_folder("file_path").alias("survey"),
        cell.cast("bigint").alias("healpix"),
        extract_partition_value("file_path", "object_group_id").alias(
            "object_group_id"
        ),
        kind.alias("kind"),
        "size_bytes",
        "modified_at",
        "n_uploads",
    )


@publishing_job
def config_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve every config and split to its ``files``, and report the configs that have none.

    The report counts the empty configs and names the first 100; the ``configs_without_files`` dataset lists them all.
    :func:`skyweave.sources.configs.resolve_config` resolves a single config and fails if it has no files.
    """
    output = JobOutput(
        spark,
        output_dir,
        "config_files",
        table_paths(data_dir, "survey_configs", "repo_files"),
    )
    configs = SurveyConfigs.read(spark, data_dir)
    latest_files = get_latest_files(read_table(spark, data_dir, "repo_files")).select(
        "file_path", "size_bytes"
    )
    resolved_files = output.publish("files", configs.label(latest_files))
    empty_configs = configs.entries.select("survey", "config").subtract(
        resolved_files.select("survey", "config")
    )
    empty_configs = output.publish("configs_without_files", empty_configs).orderBy(
        "survey", "config"
    )
    names = ["/".join(config) for config in empty_configs.take(_MAX_NAMES_IN_REPORT)]
    output.report(
        {
            "n_configs_without_files": empty_configs.count(),
            "configs_without_files": names,
        }
    )
    return resolved_files


@job
def config_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documentation, file count, HEALPix cell count and total bytes of each config and split."""
    split_keys = list(SPLIT)
    latest_files = get_latest_files(read_table(spark, data_dir, "repo_files"))
    resolved_files = SurveyConfigs.read(spark, data_dir).label(latest_files)
    sizes = resolved_files.groupBy(*split_keys).agg(
        expr("count(*) AS n_files"),
        count_distinct(extract_partition_value("file_path", "healpix")).alias(
            "n_cells"
        ),
        expr("sum(size_bytes) AS n_bytes"),
    )
    documentation_exprs = (expr(first_stated_sql(name)) for name in DOCUMENTATION)
    cards = read_table(spark, data_dir, "survey_configs").groupBy(*split_keys)
    cards = cards.agg(expr("any(is_default) AS is_default"), *documentation_exprs)
    return cards.join(sizes, split_keys, "left").fillna(0)


@job
def config_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each config and split per HEALPix cell; use ``load_config`` to read a single config.

    Records are pre-aggregated by file and object, so each payload is read once for all configs.
    """
    configs = SurveyConfigs.read(spark, data_dir)

    def aggregate_survey(survey: str) -> DataFrame:
        object_totals = (
            with_flux_sum(read_table(spark, data_dir, RECORD_TABLES[survey]))
            .groupBy(
                "file_path",
                "file_cell",
                col("object_id").cast("string").alias("object_id"),
            )
            .agg(expr("count(*) AS n_records"), expr("sum(flux_sum) AS flux_sum"))
        )
        return configs.label(object_totals, survey)

    return (
        union_all(map(aggregate_survey, RECORD_TABLES))
        .groupBy("survey", "config", "split_name", "file_cell")
        .agg(
            expr("sum(n_records) AS n_records"),
            expr("count(DISTINCT file_path) AS n_files"),
            expr("count(DISTINCT object_id) AS n_objects"),
            expr("sum(flux_sum) AS flux_sum"),
        )
    )


@publishing_job
def partition_file_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Select the infrared files needed for a match with the spectra, using only the index to prune partitions.

    The published ``plan`` also lists the files that can be skipped and required partitions that have no files.
    """
    input_paths = table_paths(data_dir, "spec_catalog", "ir_index", "repo_files")
    output = JobOutput(
        spark,
        output_dir,
        "partition_file_selection",
        input_paths,
        tolerance_arcsec=tolerance_arcsec,
    )

    def build_plan() -> DataFrame:
        required_partitions, data_files = run_concurrently(
            spark,
            lambda: materialize(
                _get_required_partitions(spark, data_dir, tolerance_arcsec)
            ),
            lambda: materialize(
                _get_partition_files(read_table(spark, data_dir, "repo_files"))
            ),
        )
        missing_partitions = required_partitions.join(
            data_files.select("folder").distinct(), "folder", "left_anti"
        )
        return union_all(
            [
                lookup_join(data_files, required_partitions, ["folder"], "left"),
                missing_partitions,
            ]
        )

    plan = output.stage("plan", build_plan)
    metrics = plan.selectExpr(
        "count_if(file_path IS NULL) AS wanted_partitions_without_file",
        "nvl(sum(size_bytes) FILTER (WHERE healpix IS NOT NULL), 0) AS bytes_to_fetch",
        "nvl(sum(size_bytes) FILTER (WHERE healpix IS NULL), 0) AS bytes_skipped",
    )
    output.report(metrics.first().asDict())
    files_to_fetch = plan.filter("file_path IS NOT NULL AND healpix IS NOT NULL")
    return files_to_fetch.select(
        "file_path", "healpix", "object_group_id", "size_bytes"
    )


def _get_required_partitions(
    spark: SparkSession, data_dir: str, tolerance_arcsec: float
) -> DataFrame:
    index = read_table(spark, data_dir, "ir_index")
    spec = read_positions(spark, data_dir, "spec")
    return with_counterparts(
        index, {"spec": spec}, {"tolerance_arcsec": tolerance_arcsec}
    ).selectExpr(
        "concat('ir/healpix=', healpix, '/object_group_id=', object_group_id) AS folder",
        "bigint(healpix) AS healpix",
        "int(object_group_id) AS object_group_id",
    )


def _get_partition_files(listing: DataFrame) -> DataFrame:
    partition_files = listing.filter(
        matches_any("file_path", ["ir/healpix=*/object_group_id=*/*.parquet"])
    )
    return get_latest_files(partition_files).selectExpr(
        "file_path", "size_bytes", "substring_index(file_path, '/', 3) AS folder"
    )


@publishing_job
def id_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Fetch objects by id from the file given in each request; ``key_no`` records the requested order.

    The published ``lookups`` also list absent and malformed ids. If ``strict`` is set, any such id fails the job.
    The lookup reads only the ids in the requested files. Payloads are decoded only for matching records.
    """
    output = JobOutput(
        spark,
        output_dir,
        "id_lookup",
        table_paths(data_dir, "id_requests", *RECORD_TABLES.values()),
    )
    requests = read_table(spark, data_dir, "id_requests")

    def look_up_ids(survey: str) -> DataFrame:
        survey_requests = requests.filter(col("survey") == survey)
        records = prune_and_prefilter(
            read_records(spark, data_dir, survey), survey_requests.select("file_path")
        )
        lookups = materialize(
            fetch_requested_records(
                survey_requests, records.select("file_path", "object_id", "row_id")
            )
        )
        flux_sums = with_flux_sum(
            prune_and_prefilter(records, lookups.select("row_id"))
        ).select("row_id", "flux_sum")
        lookups_with_flux = union_all(
            [lookups.join(flux_sums, "row_id"), lookups.filter("row_id IS NULL")]
        )
        return lookups_with_flux.withColumn(
            "object_id", col("object_id").cast("string")
        )

    other_survey_ids = explode_requested_ids(
        requests.filter(~col("survey").isin(*RECORD_TABLES))
    )
    results = [
        *map_concurrently(spark, look_up_ids, RECORD_TABLES).values(),
        other_survey_ids.withColumn("outcome", lit("absent")),
    ]
    outcomes = output.publish("lookups", union_all(results))
    count_exprs = (
        f"count_if(outcome = '{name}') AS {name}"
        for name in ("found", "absent", "malformed")
    )
    metrics = outcomes.selectExpr(*count_exprs).first()
    output.report(metrics.asDict())
    if strict and (metrics.absent or metrics.malformed):
        raise LookupError(
            f"{metrics.absent} requested ids are absent and {metrics.malformed} malformed"
        )
    found_records = outcomes.filter("outcome = 'found'")
    return found_records.select(
        "request_id", "key_no", "survey", "row_id", "object_id", "flux_sum"
    )
